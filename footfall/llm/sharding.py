"""Shards of bounded size by extendible hashing.

A directory maps the first bits of a row's hash to a shard. It starts with one shard for everything;
only shards over the byte limit are split on one more bit, so dense parts of the hash range get longer
prefixes than sparse ones. Adding documents later splits single shards and leaves the others alone.

Rows are hashed over all their columns, so that one frequent id or text does not fill a shard. Rows
that agree in all columns share every bit; if they exceed the limit together, they are numbered and
spread over overflow pages. A row that is larger than the limit has a shard of its own. Null texts
have no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.store import materialize
from footfall.sources.raw import read_raw

#: Bytes of text in a shard, at most.
SHARD_BYTES = 64 << 20


def prefix(h: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(h, 64 - bits) if bits else F.lit(0).cast("bigint")


def split_directory(rows: DataFrame, max_bytes: int, step: int = 8) -> DataFrame:
    """(bits, prefix, bytes, rows) of every shard of ``rows`` (h, bytes).

    Each round adds up the sizes for the next ``step`` bits at once, and only rows of shards that are
    still too large go on to the next round. A shard whose 64 bits are used up remains as it is.
    """
    spark, shards, left, base = rows.sparkSession, None, rows, 0
    while True:
        depths = range(base, min(base + step, 64) + 1)
        sizes = (left.select("bytes", F.explode(F.array(*(F.struct(F.lit(d).alias("bits"), prefix(F.col("h"), d).alias(
            "prefix")) for d in depths))).alias("at")).groupBy("at.bits", "at.prefix")
            .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
        sizes = materialize(sizes, spark, "shard-sizes")
        fits = (F.col("bytes") <= max_bytes) | (F.col("bits") == 64)
        above = sizes.where(~fits).select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("up"))
        own = sizes.where(fits).withColumn("up", F.shiftrightunsigned("prefix", 1))
        found = own.join(above, ["bits", "up"], "left_semi")
        if base == 0:
            found = found.unionByName(own.where("bits = 0"))
        shards = found.drop("up") if shards is None else shards.unionByName(found.drop("up"))
        open_ = sizes.where(~fits & (F.col("bits") == depths[-1])).select("prefix")
        if open_.isEmpty():
            return materialize(shards, spark, "shard-directory")
        left, base = left.withColumn("prefix", prefix(F.col("h"), depths[-1])).join(open_, "prefix", "left_semi"), depths[-1]


def with_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (its hash bits after a "b") and ``shard_bytes`` to every document.

    Columns of those names are replaced; all rows are returned, an empty table stays empty.
    """
    spark = docs.sparkSession
    plain = docs.drop("shard", "shard_bytes")
    h = F.xxhash64(*(F.col(f"`{c}`").cast("string") for c in plain.columns))
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("bigint")
    rows = materialize(plain.select(h.alias("h"), size.alias("bytes")), spark, "row-sizes")
    directory = split_directory(rows, max_bytes)
    placed = plain.select(F.struct("*").alias("doc"), h.alias("h"), size.alias("bytes"), F.lit(None).cast(
        "struct<bits:int,prefix:bigint,bytes:bigint,rows:bigint>").alias("at"))
    for (bits,) in directory.select("bits").distinct().orderBy("bits").collect():  # 65 at most
        level = directory.where(F.col("bits") == bits).select("prefix", F.struct("*").alias("found"))
        placed = (placed.withColumn("prefix", prefix(F.col("h"), bits)).join(level, "prefix", "left")
                  .select("doc", "h", "bytes", F.coalesce("at", "found").alias("at")))
    name = F.when(F.col("at.bits") > 0, F.expr("concat('b', right(lpad(bin(at.prefix), 64, '0'), at.bits))")).otherwise("b")
    overflows = (F.col("at.bytes") > max_bytes) & (F.col("at.rows") > 1)
    result = placed.where(~overflows).select("doc.*", name.alias("shard"), F.col("at.bytes").alias("shard_bytes"))
    if directory.where((F.col("bytes") > max_bytes) & (F.col("rows") > 1)).isEmpty():
        return result
    by_task = Window.partitionBy("h", "task")
    page = F.floor((F.row_number().over(by_task.orderBy("bytes")) - 1) / F.greatest(F.lit(1), F.floor(max_bytes / F.col("bytes"))))
    pages = (placed.where(overflows).withColumn("task", F.spark_partition_id())
             .withColumn("shard", F.concat_ws("-", name, "task", page.cast("string"))))
    return result.union(pages.withColumn("shard_bytes", F.sum("bytes").over(Window.partitionBy("shard")))
                        .select("doc.*", "shard", "shard_bytes"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard; its rows meet in one task, which the byte limit keeps small."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return with_shards(read_raw(spark, root, "documents")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), "shard", "shard_bytes")
