"""Sinks and load modes for Parquet tables.

Plain Parquet has no MERGE or DELETE, so conflict rules are computed as
DataFrames (``insert_ignore``, ``upsert``) and the result is written to a
new version folder; a small commit log then switches readers to it.  A
reader never sees a half-written table, and a path that is being read is
never overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


#: How CSV files write a null.
NULL_TEXT = "\\N"


# ---------------------------------------------------------------- writers

def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list | None = None, folders_per_task: int | None = None) -> None:
    """Write compressed columnar files; partition folders when asked.

    With ``partition_by`` rows of one folder are brought together, so that it
    gets few files, while a folder that holds many rows is split over several
    tasks.  Overwriting replaces the whole table, whatever folders it had.

    Tasks are planned by the size of their rows.  Where folders are many and small,
    creating them takes the time: ``folders_per_task`` then deals them out by number.
    """
    writer = df.hint("rebalance", *partition_by) if partition_by else df
    if partition_by and folders_per_task:
        writer = _by_folders(df, partition_by, folders_per_task)
    w = writer.write.mode(mode).option("compression", "zstd").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _by_folders(df: DataFrame, keys: list, folders: int, rows: int = 1_000_000) -> DataFrame:
    """Deal ``folders`` folders to a task; one with more than ``rows`` rows is split over several."""
    found = df.groupBy(*keys).agg(F.count("*").alias("n")).agg(F.count("*"), F.max("n"), F.sum("n")).first()
    tasks = max(1, -(-found[0] // folders), -(-(found[2] or 0) // rows))
    split = -(-(found[1] or 1) // rows)
    return df.repartition(tasks, *keys, *([F.pmod(F.xxhash64(*df.columns), F.lit(split))] if split > 1 else []))


def write_csv_quoted(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header row and every field quoted; quotes inside a field
    are doubled.  A null is written as ``\\N``, so that empty text stays text.
    Each task writes its own part file in parallel."""
    (df.write.mode(mode).option("header", True).option("quoteAll", True)
       .option("escape", '"').option("nullValue", NULL_TEXT).option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def keyed_layout(df: DataFrame, partition: list, clustering: list) -> DataFrame:
    """Lay rows out as a wide-column table: grouped by the partition key and
    sorted by the clustering key inside each file.

    Ranges of both keys keep one partition key's rows contiguous, and let a key
    that holds a large share of rows span several files, so no single task has
    to write it.
    """
    keys = [*partition, *clustering]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, table: str, path: str, bucket_key: str,
                    sort_key: list | None = None, buckets: int = 16) -> None:
    """Store a table bucketed on its join key and sorted for range filters.

    Two tables bucketed the same way on the join key are joined without an
    exchange.  The table is registered in the session catalog at ``path``.
    Each bucket is written by one task, as one file.
    """
    w = (df.repartition(buckets, bucket_key).write.mode("overwrite").format("parquet").option("path", path)
           .bucketBy(buckets, bucket_key))
    if sort_key:
        w = w.sortBy(*sort_key)
    w.saveAsTable(table)


def conform_schema(df: DataFrame, schema: T.StructType, renames: dict | None = None) -> DataFrame:
    """Order, rename and cast columns to a declared schema.

    Text that does not parse becomes null instead of failing the load.
    """
    renames = renames or {}
    inv = {v: k for k, v in renames.items()}
    cols = []
    for f in schema.fields:
        src = inv.get(f.name, f.name)
        c = F.col(src) if src in df.columns else F.lit(None)
        cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


# ---------------------------------------------------------- conflict rules

def _first_per_key(df: DataFrame, keys: list, order: list | None, latest: bool) -> DataFrame:
    from lakestar.operators.keys import dedupe_by_key
    return dedupe_by_key(df, keys, order, latest=latest)


def insert_ignore(target: DataFrame | None, new: DataFrame, keys: list,
                  order: list | None = None) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: stored rows stay; among new rows the first
    by ``order`` wins for each key not stored yet."""
    fresh = _first_per_key(new, keys, order, latest=False)
    if target is None:
        return fresh
    fresh = fresh.select(*target.columns).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh)


def insert_ignore_new_rows(target: DataFrame | None, new: DataFrame, keys: list,
                           order: list | None = None) -> DataFrame:
    """Only the rows ``insert_ignore`` adds, to be appended to the target."""
    fresh = _first_per_key(new, keys, order, latest=False)
    if target is None:
        return fresh
    return fresh.select(*target.columns).join(target.select(*keys), keys, "left_anti")


def upsert(target: DataFrame | None, new: DataFrame, keys: list, order: list | None = None,
           keep: list | None = None, new_is_unique: bool = False) -> DataFrame:
    """``ON CONFLICT DO UPDATE``: the last new row per key replaces the stored
    row's columns, nulls included; columns in ``keep`` (such as a serial id)
    keep their stored value.

    ``new_is_unique`` says the batch has one row per key by construction
    (it was grouped by the key, say), which saves a shuffle of the batch.
    """
    latest = new if new_is_unique else _first_per_key(new, keys, order, latest=True)
    if target is None:
        return latest
    keep = keep or []
    latest = latest.select(*[c for c in target.columns if c not in keep])
    untouched = target.join(latest.select(*keys), keys, "left_anti")
    if keep:
        latest = latest.join(target.select(*keys, *keep), keys, "left")
    return untouched.unionByName(latest.select(*target.columns))


# ------------------------------------------------------------- table store

class TableStore:
    """Versioned Parquet tables under one folder.

    A table is a base version plus appended parts, each in its own folder.
    Writes go to new folders first; a commit record (one small JSON file,
    written by a Spark job) then makes them visible.  A replace switches the
    base and drops the parts; an append adds a part.  Readers follow the
    commit records, so a switch is atomic, a failed write leaves the
    previous state in place.

    A store has one writer at a time (one load job); any number of readers.
    """

    _LOG_SCHEMA = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType()),
    ])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_path = f"{self.root}/_commits"
        self._cache: list[dict] | None = None

    # commit log -----------------------------------------------------
    def _records(self) -> list[dict]:
        if self._cache is None:
            try:
                rows = self.spark.read.schema(self._LOG_SCHEMA).json(self._log_path).collect()
            except AnalysisException:
                rows = []
            self._cache = sorted((r.asDict() for r in rows), key=lambda r: r["seq"])
        return self._cache

    def commit(self, tables: dict[str, str] | None = None, parts: dict[str, list[str]] | None = None,
               slots: dict[str, dict[str, str]] | None = None, steps: list[str] | None = None) -> None:
        """Make staged folders visible in one record file.

        ``slots`` maps a table to {slot: folder}: the folder replaces that
        slot (a partition of the key space, such as one year) only.  ``steps``
        names the steps of a load that are finished with this commit.
        """
        recs = [("table", n, p) for n, p in (tables or {}).items()]
        recs += [("part", n, p) for n, ps in (parts or {}).items() for p in ps]
        recs += [("slot", n, f"{k}\t{p}") for n, sl in (slots or {}).items() for k, p in sl.items()]
        recs += [("step", step, "") for step in steps or []]
        seq = time.time_ns()
        rows = [(seq + i, k, n, v) for i, (k, n, v) in enumerate(recs)]
        # a handful of metadata rows: one file keeps the record atomic
        (self.spark.createDataFrame(rows, self._LOG_SCHEMA).coalesce(1)
             .write.mode("append").json(self._log_path))
        if self._cache is not None:
            # one writer per store: what it wrote is what it would read back
            self._cache.extend({"seq": a, "kind": b, "name": c, "value": d} for a, b, c, d in rows)

    def _state(self, name: str) -> tuple[str | None, list[str]]:
        base, parts, slots = None, [], {}
        for r in self._records():
            if r["name"] != name:
                continue
            if r["kind"] == "table":
                base, parts, slots = r["value"], [], {}
            elif r["kind"] == "part" and r["value"] not in parts:
                parts.append(r["value"])
            elif r["kind"] == "slot":
                k, p = r["value"].split("\t", 1)
                slots[k] = p
        return base, parts + [slots[k] for k in sorted(slots)]

    def finished(self) -> set[str]:
        """Steps finished since the tables were last reset, so that a stopped load can go on after them."""
        steps: set[str] = set()
        for r in self._records():
            if r["kind"] == "step":
                steps = steps | {r["name"]} if r["name"] else set()
        return steps

    def slot(self, name: str, key: str) -> DataFrame | None:
        """The rows of one slot of a table, or None."""
        for r in reversed(self._records()):
            if r["name"] == name and r["kind"] == "table":
                return None
            if r["name"] == name and r["kind"] == "slot" and r["value"].split("\t", 1)[0] == key:
                return self.spark.read.parquet(r["value"].split("\t", 1)[1])
        return None

    def max_value(self, name: str, column: str) -> int:
        """Largest value of an integer column, or -1 when the table is empty or absent."""
        df = self.read(name)
        if df is None:
            return -1
        v = df.agg(F.max(column)).first()[0]
        return -1 if v is None else int(v)

    # tables ---------------------------------------------------------
    def exists(self, name: str) -> bool:
        base, parts = self._state(name)
        return base is not None or bool(parts)

    def read(self, name: str) -> DataFrame | None:
        base, parts = self._state(name)
        paths = ([base] if base else []) + parts
        return self.spark.read.parquet(*paths) if paths else None

    def stage(self, name: str, df: DataFrame, partition_by: list | None = None) -> str:
        """Write ``df`` to a new folder that is not yet visible; return it."""
        path = f"{self.root}/{name}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        write_parquet(df, path, partition_by=partition_by)
        return path

    def replace(self, name: str, df: DataFrame, partition_by: list | None = None) -> DataFrame:
        """Write a new version, then switch readers to it."""
        path = self.stage(name, df, partition_by)
        self.commit(tables={name: path})
        return self.spark.read.parquet(path)

    def replace_all(self, frames: dict[str, DataFrame], parallel: int = 4,
                    parts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        """Replace several tables (and append ``parts``) with one commit.

        The tables are written by concurrent Spark jobs; readers switch to
        all of them at once, so they never see a half-loaded star.
        """
        from concurrent.futures import ThreadPoolExecutor
        self._records()
        parts = parts or {}
        jobs = {("table", n): df for n, df in frames.items()}
        jobs.update({("part", n): df for n, df in parts.items()})
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            futures = {k: pool.submit(self.stage, k[1], df) for k, df in jobs.items()}
            paths = {k: f.result() for k, f in futures.items()}
        self.commit(tables={n: p for (k, n), p in paths.items() if k == "table"},
                    parts={n: [p] for (k, n), p in paths.items() if k == "part"})
        return {n: self.read(n) for n in list(frames) + list(parts)}

    def append(self, name: str, df: DataFrame, partition_by: list | None = None) -> DataFrame:
        """Add rows as a new part; a rerun appends them again."""
        path = self.stage(name, df, partition_by)
        self.commit(parts={name: [path]})
        return self.read(name)

    def reset(self, schemas: dict[str, T.StructType], seed: dict[str, DataFrame] | None = None,
              parallel: int = 4) -> None:
        """Drop the listed tables and recreate them, empty or with ``seed`` rows,
        in one commit.  No step of an earlier load counts as finished any more."""
        from concurrent.futures import ThreadPoolExecutor
        seed = seed or {}
        frames = {n: seed[n].select(*s.fieldNames()) if n in seed else self.spark.createDataFrame([], s)
                  for n, s in schemas.items()}
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            futures = {n: pool.submit(self.stage, n, df) for n, df in frames.items()}
            self.commit(tables={n: f.result() for n, f in futures.items()}, steps=[""])

    def insert_ignore(self, name: str, new: DataFrame, keys: list, order: list | None = None) -> DataFrame:
        """Append the rows whose key is not stored yet (first new row wins)."""
        return self.append(name, insert_ignore_new_rows(self.read(name), new, keys, order))

    def upsert(self, name: str, new: DataFrame, keys: list, order: list | None = None,
               keep: list | None = None, new_is_unique: bool = False) -> DataFrame:
        """Rewrite the table with the last new row per key replacing the stored one."""
        return self.replace(name, upsert(self.read(name), new, keys, order, keep, new_is_unique))

    def counts(self, names: list[str]) -> DataFrame:
        """Row count of each table, as (table_name, rows)."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(n).alias("table_name"), "rows") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def reset_namespace(spark: SparkSession, namespace: str, tables: dict[str, T.StructType],
                    location: str) -> None:
    """Create a catalog namespace, then drop and recreate its tables empty,
    each as an external Parquet table under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name, schema in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.catalog.createTable(f"{namespace}.{name}", path=f"{location}/{name}",
                                  source="parquet", schema=schema)
