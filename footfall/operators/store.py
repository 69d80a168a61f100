"""Table storage: whole-table writes, versioned tables and idempotent upserts.

Plain Parquet has no atomic replace or MERGE. A versioned table therefore keeps
each write in its own ``version=<n>`` folder and a small pointer table names
the current version; a write becomes current only after its data is complete,
so an interrupted write never becomes visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import table_path


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Replace the named table with ``df`` and return a scan of what was written."""
    path = table_path(spark, name)
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", "true").option("inferSchema", "true")
    return r.load(path)


def write_sorted(df: DataFrame, spark: SparkSession, name: str, by: list[str], rows_per_file: int = 5_000_000) -> DataFrame:
    """Replace the named table with ``df`` in ascending order of ``by``, nulls last, and return a scan of it.

    Reading the files in the order of their names gives the sorted table. Rows are spread by ranges of
    ``by`` and then of a hash of the whole row, so that one frequent value doesn't fill a task.
    """
    path = table_path(spark, name)
    rest = F.xxhash64(*(F.col(f"`{c}`").cast("string") for c in df.columns))
    (df.orderBy(*(F.col(c).asc_nulls_last() for c in by), rest)
     .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path))
    return spark.read.parquet(path)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared table area and return a scan of it.

    Used where a job reads the same intermediate result several times: the
    result is computed once, its lineage is cut, and a lost executor re-reads
    files instead of recomputing from raw feeds.
    """
    from footfall.session import scratch_path
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, p, _ = _hadoop_fs(spark, path)
    return fs.exists(p)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for; all others keep their files."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def update_partitions(df: DataFrame, path: str, by: str) -> DataFrame:
    """Make the table at ``path`` equal to ``df`` by writing only the partitions whose rows changed; returns a scan of it.

    Partitions are compared by their number of rows and the sum of their rows' hashes. If one has no rows any
    more, the whole table is written.
    """
    spark = df.sparkSession
    df = materialize(df, spark, "table-update")
    if not exists(spark, path):
        overwrite_partitions(df.repartition(by), path, by)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    stored = spark.read.schema(df.schema).parquet(path)

    def content(rows: DataFrame) -> DataFrame:
        row = F.xxhash64(*df.columns).cast("decimal(38,0)")
        return rows.groupBy(by).agg(F.struct(F.count("*").alias("rows"), F.sum(row).alias("sum")).alias("content"))

    new, old = content(df).alias("new"), content(stored).alias("old")
    differs = new.join(old, F.col(f"new.{by}").eqNullSafe(F.col(f"old.{by}")), "full").where(~F.col("new.content").eqNullSafe(F.col("old.content")))
    changed = differs.select(F.col(f"new.{by}").alias("changed"), F.col("new.content").isNull().alias("gone")).collect()  # one row per partition
    if any(r.gone for r in changed):
        df.repartition(by).write.mode("overwrite").partitionBy(by).parquet(path)
    elif changed:
        overwrite_partitions(df.where(F.col(by).isin([r.changed for r in changed])).repartition(by), path, by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


class VersionedTable:
    """A table whose every write is a new version; the newest complete one is current.

    Layout under ``path``: ``data/version=<n>/`` holds each version's rows and
    ``commits/<n>`` marks a complete version. Readers take the largest
    committed version. A marker is written aside with its tag and then renamed, so
    it never appears without its tag. Only the newest ``keep`` versions (the current one
    included) can be read, whichever run wrote them. Files of older versions are
    deleted if this object wrote them itself; those of earlier runs are left to
    the deployment.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 6):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep
        self._written: list[int] = []

    def _list(self, sub: str) -> list[str]:
        fs, p, jvm = _hadoop_fs(self.spark, f"{self.path}/{sub}")
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p)]

    def versions(self) -> list[int]:
        """Committed versions that can be read, ascending."""
        return self._committed()[-self.keep:]

    def _committed(self) -> list[int]:
        return sorted(int(n) for n in self._list("commits") if n.isdigit())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None or v not in self.versions():
            raise FileNotFoundError(f"no committed version {version} in {self.path}")
        return self.spark.read.parquet(f"{self.path}/data/version={v}")

    def write(self, df: DataFrame, tag: str | None = None) -> int:
        """Write ``df`` as the next version, then commit it (with an optional tag) and apply retention."""
        cur = self.current_version() or 0
        attempted = [int(n.split("=", 1)[1]) for n in self._list("data") if n.startswith("version=")]
        v = max([cur] + attempted) + 1
        df.write.mode("overwrite").parquet(f"{self.path}/data/version={v}")
        self._commit(v, tag if tag is not None else uuid.uuid4().hex)
        self._written.append(v)
        self._retain()
        return v

    def _commit(self, version: int, tag: str) -> None:
        """Make a written version current in one step."""
        fs, aside, jvm = _hadoop_fs(self.spark, f"{self.path}/uncommitted/{version}-{uuid.uuid4().hex}")
        out = fs.create(aside, False)
        out.write(bytearray(tag.encode()))
        out.close()
        commits = jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits")
        fs.mkdirs(commits)
        if not fs.rename(aside, jvm.org.apache.hadoop.fs.Path(commits, str(version))):
            raise FileExistsError(f"version {version} of {self.path} was committed by another run")

    def current_tag(self) -> str | None:
        """Tag of the current version (for example the last applied batch), or None."""
        v = self.current_version()
        if v is None:
            return None
        fs, marker, jvm = _hadoop_fs(self.spark, f"{self.path}/commits/{v}")
        stream = fs.open(marker)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
        line = reader.readLine()
        reader.close()
        return line

    def _retain(self) -> None:
        committed = self._committed()
        drop = committed[:-self.keep] if len(committed) > self.keep else []
        fs, _, jvm = _hadoop_fs(self.spark, self.path)
        for v in drop:
            if v not in self._written:
                continue
            # Uncommit first, so a reader never picks a version whose data is going away.
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits/{v}"), False)
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/data/version={v}"), True)
            self._written.remove(v)


def upsert_by_key(history: DataFrame, new_rows: DataFrame, keys: list[str], protect_existing: bool = True) -> DataFrame:
    """Add ``new_rows`` to ``history``; existing keys keep their row when ``protect_existing``.

    Without protection, new rows replace existing rows of the same key. Columns
    missing on either side become null.
    """
    if protect_existing:
        fresh = new_rows.join(history.select(*keys), keys, "left_anti")
        return history.unionByName(fresh, allowMissingColumns=True)
    kept = history.join(new_rows.select(*keys), keys, "left_anti")
    return kept.unionByName(new_rows, allowMissingColumns=True)
