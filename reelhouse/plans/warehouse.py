"""A versioned warehouse of Parquet tables with all-or-nothing publishing.

Parquet tables cannot be updated, so a load writes each changed table as a
new folder and then publishes one small manifest that names the current
folders of all eleven tables.  Readers resolve tables through the newest
manifest, so the ten writes of a load become visible together or not at
all.  Manifests are numbered and never overwritten; publishing creates the
next number by an atomic rename, which fails if another writer got there
first.

These layouts keep each load's writes proportional to its batch:

* dimensions are rewritten whole (one folder), except that movies and companies,
  which grow without end, are stored in buckets of their keys once they are large,
  and a load writes only the buckets it touches;
* bridges only ever grow, so a load appends one folder of unseen links;
* the daily fact is stored by day: a load writes the days it touches and
  the manifest repoints those days, leaving every other day's files alone.

The initial state can point at a read-only snapshot folder (one Parquet
file per table); nothing in it is ever written.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import STORED_TABLES, WAREHOUSE_TABLES

MANIFEST_DIR = "_manifests"
FACT = "fact_movie_daily"
# Dimensions that grow with the data; from two times BUCKET_ROWS rows they are stored in buckets.
GROWING = ("dim_movie", "dim_company")
BUCKET_ROWS = 1_000_000
RUNS_SCHEMA = "run_id bigint, published boolean"
# Folders of finished runs that a manifest lists before they are merged into one.
MOST_RUN_FOLDERS = 50


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def bucket_of(name: str, buckets: int) -> Column:
    """The bucket of a dimension row, from its key."""
    return F.pmod(F.xxhash64(WAREHOUSE_TABLES[name].key[0]), F.lit(buckets)).cast("int")


@dataclass
class Manifest:
    """Where each table's files are: ``paths`` per table, the fact's day folders, the
    folders that record finished runs, and for dimensions in buckets their number and
    the folders of those that loads have written."""

    version: int = 0
    paths: dict[str, list[str]] = field(default_factory=dict)
    fact_days: dict[str, str] = field(default_factory=dict)
    run_paths: list[str] = field(default_factory=list)
    bucket_counts: dict[str, int] = field(default_factory=dict)
    buckets: dict[str, dict[str, str]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(vars(self), sort_keys=True)

    def next(self) -> "Manifest":
        """A copy with the next version number, to be changed."""
        return Manifest(self.version + 1, {k: list(v) for k, v in self.paths.items()}, dict(self.fact_days),
                        list(self.run_paths), dict(self.bucket_counts), {k: dict(v) for k, v in self.buckets.items()})

    @staticmethod
    def from_json(text: str) -> "Manifest":
        return Manifest(**json.loads(text))


class Warehouse:
    """The eleven warehouse tables under ``root``, read through the newest manifest."""

    def __init__(self, spark: SparkSession, root: str, write_threads: int = 6):
        self.spark = spark
        self.write_threads = write_threads
        self.root = root.rstrip("/")
        self.manifest = self._newest_manifest()
        self.made: set[str] = set()

    # -- manifests --------------------------------------------------------------
    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFEST_DIR}/{version:09d}.json"

    def _newest_manifest(self) -> Manifest:
        folder = f"{self.root}/{MANIFEST_DIR}"
        if not _exists(self.spark, folder):
            return Manifest()
        fs, p = _fs(self.spark, folder)
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".json"))
        if not names:
            return Manifest()
        return Manifest.from_json(_read_text(self.spark, f"{folder}/{names[-1]}"))

    @property
    def initialized(self) -> bool:
        return self.manifest.version > 0

    # -- reading ----------------------------------------------------------------
    def table(self, name: str, manifest: Manifest | None = None) -> DataFrame:
        spec = WAREHOUSE_TABLES[name]
        manifest = manifest or self.manifest
        paths = manifest.paths.get(name, [])
        reader = self.spark.read.schema(spec.schema)
        base = reader.parquet(*paths) if paths else self.spark.createDataFrame([], spec.schema)
        if own := manifest.buckets.get(name):
            rest = base.filter(~bucket_of(name, manifest.bucket_counts[name]).isin([int(b) for b in own]))
            return rest.unionByName(reader.parquet(*sorted(own.values())))
        if name != FACT or not manifest.fact_days:
            return base
        days = [F.lit(d).cast("date") for d in sorted(manifest.fact_days)]
        kept = base.filter(F.col("date_id").isNull() | ~F.col("date_id").isin(*days))
        replaced = reader.parquet(*sorted(set(manifest.fact_days.values())))
        return kept.unionByName(replaced)

    def derived(self, name: str) -> DataFrame:
        """A stored result that publishes keep next to the tables."""
        return self.spark.read.parquet(*self.manifest.paths[name])

    def fact_for_days(self, days, manifest: Manifest | None = None) -> DataFrame:
        """The fact rows of the given snapshot days only, reading only their files.

        Days stored in their own folders are read from those; the others come
        from the base files with a pushed-down day filter.
        """
        spec, manifest = WAREHOUSE_TABLES[FACT], manifest or self.manifest
        reader = self.spark.read.schema(spec.schema)
        wanted = sorted({d.isoformat() if hasattr(d, "isoformat") else str(d) for d in days})
        own = sorted({manifest.fact_days[d] for d in wanted if d in manifest.fact_days})
        rest = [F.lit(d).cast("date") for d in wanted if d not in manifest.fact_days]
        parts = []
        if own:
            parts.append(reader.parquet(*own))
        if rest and manifest.paths.get(FACT):
            parts.append(reader.parquet(*manifest.paths[FACT]).filter(F.col("date_id").isin(*rest)))
        if not parts:
            return self.spark.createDataFrame([], spec.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def buckets_with(self, name: str, keys: DataFrame) -> DataFrame | None:
        """The rows of a growing dimension that share a bucket with the given keys, or None
        while the table is small enough to be written whole."""
        n = self.manifest.bucket_counts.get(name) or self.table(name).count() // BUCKET_ROWS
        if n < 2:
            return None
        self.manifest.bucket_counts[name] = n
        touched = [r[0] for r in keys.select(bucket_of(name, n)).distinct().collect()]
        own = self.manifest.buckets.get(name, {})
        reader = self.spark.read.schema(WAREHOUSE_TABLES[name].schema)
        rest = [b for b in touched if str(b) not in own]
        base = reader.parquet(*self.manifest.paths[name]).filter(bucket_of(name, n).isin(rest))
        written = [own[str(b)] for b in touched if str(b) in own]
        return base.unionByName(reader.parquet(*written)) if written else base

    def runs(self) -> DataFrame:
        """The finished runs: (run_id, published), where a run that could not publish is false."""
        if not self.manifest.run_paths:
            return self.spark.createDataFrame([], RUNS_SCHEMA)
        return self.spark.read.schema(RUNS_SCHEMA).parquet(*self.manifest.run_paths)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}

    # -- writing ----------------------------------------------------------------
    def _new_folder(self, name: str) -> str:
        path = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        self.made.add(path)
        return path

    def _remove(self, path: str) -> bool:
        """Removes a folder that this object has written; others are left alone."""
        if path not in self.made:
            return False
        fs, p = _fs(self.spark, path)
        self.made.discard(path)
        return bool(fs.delete(p, True))

    def _write(self, name: str, df: DataFrame) -> str:
        path = self._new_folder(name)
        spec = WAREHOUSE_TABLES[name]
        df.select(*[F.col(c).cast(spec.schema[c].dataType) for c in spec.columns]).write.parquet(path)
        return path

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        fact_days: DataFrame | None = None,
        buckets: Mapping[str, DataFrame] | None = None,
        runs: DataFrame | Sequence[int] | None = None,
        check: Callable[[dict[str, DataFrame], dict[str, DataFrame]], bool] | None = None,
        derive: Callable[[dict[str, DataFrame], dict[str, DataFrame], Manifest], dict[str, tuple[DataFrame, bool]]] | None = None,
    ) -> Manifest | None:
        """Writes new folders and publishes them together in one new manifest.

        ``replace`` tables are rewritten whole (the fact too, when a change
        touches every day), ``append`` tables get one more folder, and
        ``fact_days`` holds complete rows of the days it touches, and ``buckets`` those of
        the buckets that ``buckets_with`` gave, merged.
        ``runs`` are recorded as finished: (run_id, published), or the ids of
        published runs.  Nothing is visible until the manifest is in place.
        ``check`` gets the rows written per table and the tables as they would be;
        if it returns false, nothing is published, the new folders are removed, and
        the result is None.  ``derive`` gets the tables before and after and the new
        manifest; the results it returns by name are published with them, in place of
        the stored ones or, with True, added to them.  Stored results that a change of
        the tables would leave behind are dropped.
        """
        m, made_before = self.manifest.next(), set(self.made)
        # The writes are independent Spark jobs; they run concurrently and the
        # manifest is committed only after every one has finished.
        tasks = [("replace", name, df) for name, df in (replace or {}).items()]
        tasks += [("append", name, df) for name, df in (append or {}).items()]
        if fact_days is not None:
            tasks.append(("days", FACT, fact_days))
        tasks += [("buckets", name, df) for name, df in (buckets or {}).items()]
        if runs is not None:
            if not isinstance(runs, DataFrame):
                runs = self.spark.createDataFrame([(int(r), True) for r in runs], RUNS_SCHEMA)
            runs = runs.select("run_id", "published")
            if len(m.run_paths) >= MOST_RUN_FOLDERS:
                runs, m.run_paths = self.runs().union(runs), []
            tasks.append(("runs", "finished_runs", runs))
        with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), self.write_threads))) as pool:
            written = list(pool.map(lambda t: (t[0], t[1], self._write_task(t[0], t[1], t[2])), tasks))
        for kind, name, result in written:
            if kind == "replace":
                m.paths[name] = [result]
                m.buckets.pop(name, None)
                m.bucket_counts.pop(name, None)
                if name == FACT:
                    m.fact_days = {}
            elif kind == "append":
                m.paths.setdefault(name, [])
                m.paths[name].append(result)
            elif kind == "runs":
                m.run_paths.append(result)
            elif kind == "buckets":
                m.buckets.setdefault(name, {}).update(result)
            else:
                m.fact_days.update(result)
        if check is not None:
            folders = {name: sorted(result.values()) if isinstance(result, dict) else [result]
                       for kind, name, result in written if kind != "runs"}
            rows = {name: self.spark.read.schema(WAREHOUSE_TABLES[name].schema).parquet(*paths)
                    for name, paths in folders.items() if paths}
            if not check(rows, {name: self.table(name, m) for name in WAREHOUSE_TABLES}):
                for path in self.made - made_before:
                    self._remove(path)
                return None
        if derive is not None:
            after = {name: self.table(name, m) for name in WAREHOUSE_TABLES}
            for name, (df, added) in derive(self.tables(), after, m).items():
                path = self._new_folder(name)
                df.write.parquet(path)
                m.paths[name] = [*(m.paths[name] if added else []), path]
        elif replace or append or buckets or fact_days is not None:
            m.paths = {name: paths for name, paths in m.paths.items() if name in WAREHOUSE_TABLES}
        self._commit(m)
        return m

    def compact(self, most_folders: int = 1) -> DataFrame:
        """Merges tables that loads have spread over more than ``most_folders`` folders.

        Rows stay as they are, repeats included.  Then the folders of earlier versions
        that this object has written are removed; readers of those versions must have
        ended.  Folders of other runs are left and listed.  The daily fact keeps
        its folder for each day, which loads rewrite whole.

        Returns (table_name, folders_before, folders_after, removed, left).
        """
        before = {name: len(paths) for name, paths in self.manifest.paths.items()}
        spread = [name for name in WAREHOUSE_TABLES if before.get(name, 0) > most_folders and name != FACT]
        if spread:
            self.publish(replace={name: self.table(name).hint("rebalance") for name in spread}, derive=lambda *_: {})
        used = {path for paths in self.manifest.paths.values() for path in paths} | set(self.manifest.run_paths)
        used |= {path.rsplit("/", 1)[0] for parts in (self.manifest.fact_days, *self.manifest.buckets.values()) for path in parts.values()}
        rows = []
        for name in WAREHOUSE_TABLES:
            fs, p = _fs(self.spark, f"{self.root}/data/{name}")
            stored = [f"{self.root}/data/{name}/{s.getPath().getName()}" for s in fs.listStatus(p)] if fs.exists(p) else []
            old = [path for path in stored if path not in used]
            removed = sum(self._remove(path) for path in old)
            rows.append((name, before.get(name, 0), len(self.manifest.paths.get(name, [])), removed, len(old) - removed))
        return self.spark.createDataFrame(rows, "table_name string, folders_before int, folders_after int, removed int, left int")

    def _write_task(self, kind: str, name: str, df: DataFrame):
        if kind == "runs":
            path = self._new_folder(name)
            df.hint("rebalance").write.parquet(path)
            return path
        if kind not in ("days", "buckets"):
            return self._write(name, df)
        path = self._new_folder(name)
        spec = WAREHOUSE_TABLES[name]
        rows = df.select(*[F.col(c).cast(spec.schema[c].dataType) for c in spec.columns])
        # One sub-folder per day or bucket (the rows keep their columns), so the
        # manifest can repoint single ones.  Rebalancing lets adaptive execution
        # spread a large part over several tasks.
        part = F.date_format("date_id", "yyyy-MM-dd") if kind == "days" else bucket_of(name, self.manifest.bucket_counts[name])
        rows.withColumn("_part", part).hint("rebalance", "_part").write.partitionBy("_part").parquet(path)
        fs, p = _fs(self.spark, path)
        folders = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return {folder.removeprefix("_part="): f"{path}/{folder}" for folder in folders if folder.startswith("_part=")}

    def _commit(self, m: Manifest) -> None:
        final = self._manifest_path(m.version)
        tmp = f"{self.root}/{MANIFEST_DIR}/.{uuid.uuid4().hex}.tmp"
        _write_text(self.spark, tmp, m.to_json())
        fs, src = _fs(self.spark, tmp)
        _, dst = _fs(self.spark, final)
        # Some file systems let a rename replace an existing file, so look first.
        if fs.exists(dst) or not fs.rename(src, dst):
            fs.delete(src, False)
            raise RuntimeError(f"another writer published version {m.version} first")
        self.manifest = m


def init_warehouse(spark: SparkSession, root: str, snapshot_dir: str | None = None) -> Warehouse:
    """Creates the eleven tables when absent and keeps existing ones.

    With ``snapshot_dir``, the six stored tables start from its Parquet
    files (read in place).  Tables that are still absent are created empty.
    A second call changes nothing.
    """
    wh = Warehouse(spark, root)
    if wh.initialized and all(t in wh.manifest.paths for t in WAREHOUSE_TABLES):
        return wh
    m = wh.manifest.next()
    for name, spec in WAREHOUSE_TABLES.items():
        if name in m.paths:
            continue
        stored = f"{(snapshot_dir or '').rstrip('/')}/{name}.parquet"
        if snapshot_dir and name in STORED_TABLES and _exists(spark, stored):
            m.paths[name] = [stored]
        else:
            # An absent table starts empty: it has its schema and no files yet.
            m.paths[name] = []
    wh._commit(m)
    return wh


def table_columns(wh: Warehouse) -> list[tuple[str, str, str, int | None, bool]]:
    """(table_name, column_name, data_type, key_position, required) for every column of the tables.

    Stored files tell their own columns and types, also where these differ from the
    declared ones; declared columns that the files lack follow.
    """
    rows = []
    for name, spec in WAREHOUSE_TABLES.items():
        paths = wh.manifest.paths.get(name)
        stored = wh.spark.read.parquet(*paths).schema.fields if paths else []
        for f in stored + [f for f in spec.schema.fields if f.name not in {s.name for s in stored}]:
            pos = spec.key.index(f.name) + 1 if f.name in spec.key else None
            rows.append((name, f.name, f.dataType.simpleString(), pos, f.name in spec.required))
    return rows


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Registers the tables and the four report views as temporary views."""
    from reelhouse.plans import reports as R

    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    latest = R.movie_latest(tables["fact_movie_daily"], tables["dim_movie"])
    views = {
        "vw_movie_latest": latest,
        "vw_genre_popularity": R.genre_popularity(
            R.join_genre_bridge(latest, tables["bridge_movie_genre"], tables["dim_genre"])),
        "vw_top_movies": R.top_movies(latest),
        "vw_continent_popularity": R.continent_popularity(
            R.join_country_bridge(latest, tables["bridge_movie_country"], tables["dim_country"])),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def query_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                    args: Mapping[str, object] | None = None) -> DataFrame:
    """Runs caller-written SQL over the tables and report views, with bound named parameters."""
    register_views(spark, tables)
    return spark.sql(sql, args=dict(args)) if args else spark.sql(sql)
