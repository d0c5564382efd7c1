"""Repair of tables that break required columns, references or keys.

Tables are repaired parents first, so the links of a movie that goes are orphans
and go too.  Equal rows are counted, never gathered: a key with very many rows is
reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.scalars import date_text
from reelhouse.schemas import WAREHOUSE_TABLES, TableSpec

AUDIT_TIMES = ("updated_at", "inserted_at")


def key_text(spec: TableSpec) -> Column:
    """A row's key as text: days as yyyy-MM-dd, parts joined by '|'."""
    return F.concat_ws("|", *[date_text(F.col(k)) if spec.schema[k].dataType.typeName() == "date" else F.col(k).cast("string")
                              for k in spec.key])


def repair_table(rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The rows that may stay, and the distinct removed rows with ``reason`` and ``copies``.

    Reasons, the first that applies: ``not_null``, ``orphan`` and ``duplicate``.  Of
    several rows with one key, the last written stays, then the one with the greatest
    values.  Only references to the given parents are checked.
    """
    columns = rows.columns
    gap = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in {*spec.required, *spec.key}])
    flagged = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    orphan = F.lit(False)
    for i, ref in enumerate(ref for ref in spec.foreign_keys if ref.parent in parents):
        known = parents[ref.parent].select(F.col(ref.parent_column).alias(ref.column), F.lit(True).alias(f"_known{i}"))
        flagged = flagged.join(known, ref.column, "left")
        orphan = orphan | F.col(f"_known{i}").isNull()
    flagged = flagged.select(*columns, "copies", F.when(gap, "not_null").when(orphan, "orphan").alias("reason"))
    clean = flagged.filter("reason IS NULL")
    order = sorted((c for c in columns if c not in spec.key), key=lambda c: AUDIT_TIMES.index(c) if c in AUDIT_TIMES else 9)
    if order:
        kept = clean.groupBy(*spec.key).agg(F.max(F.struct(*order)).alias("_last")).select(*spec.key, "_last.*").select(*columns)
    else:
        kept = clean.select(*columns)
    surplus = (clean.select(*columns, "copies").unionByName(kept.withColumn("copies", F.lit(-1)))
               .groupBy(*columns).agg(F.sum("copies").alias("copies")).filter("copies > 0")
               .withColumn("reason", F.lit("duplicate")))
    return kept, flagged.filter("reason IS NOT NULL").unionByName(surplus)


def repair_tables(tables: Mapping[str, DataFrame], keep=lambda df: df) -> tuple[dict[str, DataFrame], DataFrame]:
    """All given tables repaired, and what was removed: (table_name, key_value, reason, copies, row).

    ``row`` is the removed row as JSON text, so it can be brought back.  ``keep`` is
    applied to every repaired table before its children are checked against it; it may
    write the table, so that it is not repaired again for each of them.
    """
    repaired: dict[str, DataFrame] = {}
    removed = []
    for name in (n for n in WAREHOUSE_TABLES if n in tables):
        spec = WAREHOUSE_TABLES[name]
        kept, gone = repair_table(tables[name], spec, repaired)
        repaired[name] = keep(kept)
        removed.append(gone.select(F.lit(name).alias("table_name"), key_text(spec).alias("key_value"), "reason", "copies",
                                   F.to_json(F.struct(*tables[name].columns)).alias("row")))
    return repaired, reduce(DataFrame.unionByName, removed)
