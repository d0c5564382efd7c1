"""The continent lookup file: a two-column CSV read by its header names.

Columns bind by header name, not by position, and values are kept exactly
as read (no trimming, and the code ``NA`` stays a string).  ``line_no`` is
the row's line in the file (the header is line 1), so that later steps can
let the last row of a code win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOOKUP_COLUMNS = ("iso_3166_1", "continent")


def _require(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(f"lookup file not found: {path}")


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the lookup CSV by header names; a missing file is an error.

    Every field is read as text: blank fields are empty strings and ``NA``
    stays ``NA``.  The file is small by nature (one
    row per country code), so numbering its rows in one ordered window is
    cheap.
    """
    _require(spark, path)
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
           .csv(path))
    missing = [c for c in LOOKUP_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"lookup file lacks columns {missing}")
    # A CSV field has no NULL: a blank field is the empty string.
    fields = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in LOOKUP_COLUMNS]
    ordered = raw.select(*fields).withColumn("_seq", F.monotonically_increasing_id())
    line_no = (F.row_number().over(Window.orderBy("_seq")) + 1).cast("bigint")
    return ordered.select(line_no.alias("line_no"), *LOOKUP_COLUMNS)


def read_lookup_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads lookup rows already landed as a table (line_no, iso_3166_1, continent)."""
    _require(spark, path)
    return spark.read.parquet(path).select("line_no", *LOOKUP_COLUMNS)
