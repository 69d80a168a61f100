"""Near copies of documents by SimHash fingerprints that differ in few bits.

Two fingerprints that differ in at most 2r bits have a common variant at r bits or fewer from each.
So every distinct fingerprint is written out with all its variants in that half radius and the
variants meet in a shuffle. All fingerprints around one variant lie within 2r bits of each other and
there are never more than the variants of one fingerprint, so it is enough to link each to the smallest.

Null texts count as empty. Texts without words have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.operators.store import materialize
from footfall.sources.raw import read_raw

BITS = 64


def simhash(text: str | None, shingle: int) -> int:
    """Majority of the bits of the hashes of all runs of ``shingle`` words, as a signed 64-bit number."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_simhash(docs: DataFrame, shingle: int = 3, column: str = "simhash") -> DataFrame:
    """Add the fingerprint of each whole text as a bigint; a column of that name is replaced."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((simhash(t.as_py(), shingle) for t in texts), pa.int64())

    return docs.withColumn(column, F.arrow_udf(fingerprints, "bigint")(F.col("text").cast("string")))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprints`` (simhash) at ``max_bits`` (even) or fewer bits."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the radius of the variants")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)]
    signed = [f - 2**BITS if f >= 2**(BITS - 1) else f for f in flips]
    variants = (fingerprints.select("simhash", F.explode(F.array(*map(F.lit, signed))).alias("flip"))
                .select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("variant")))
    near = variants.withColumn("least", F.min("simhash").over(Window.partitionBy("variant")))
    return (near.where("simhash <> least").select(F.col("simhash").alias("a"), F.col("least").alias("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_copy_groups(hashed: DataFrame, max_bits: int = 2) -> DataFrame:
    """(simhash, component, component_id) per distinct fingerprint of ``hashed`` (doc_id, simhash).

    ``component`` is the smallest fingerprint and ``component_id`` the smallest doc_id that links reach.
    Copies of one fingerprint are counted once before anything is shuffled by variant.
    """
    spark = hashed.sparkSession
    distinct = materialize(hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), spark, "simhashes")
    groups = connected_components(fingerprint_links(distinct, max_bits))
    joined = materialize(distinct.join(groups, distinct["simhash"] == groups["node"], "left")
                         .select("simhash", "first_id", F.coalesce("component", "simhash").alias("component")),
                         spark, "simhash-groups")
    ids = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return joined.join(ids, "component").select("simhash", "component", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Rows without an id come last. Of rows that agree in all columns one stays. Documents without near
    copies all stay, and so do all columns, whatever their names.
    """
    spark = docs.sparkSession
    row = F.xxhash64(*(F.col(f"`{c}`").cast("string") for c in docs.columns))
    keys = [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id"), row.alias("row_hash")]
    hashed = materialize(with_simhash(docs.select("doc_id", F.col("text").cast("string").alias("text"), *keys), shingle)
                         .select("doc_id", "id", "row_hash", "simhash"), spark, "simhashes-by-row")
    kept = (hashed.join(near_copy_groups(hashed, max_bits), "simhash")
            .groupBy("component").agg(F.min(F.struct("id", "row_hash")).alias("kept")).select("kept.*"))
    repeated = hashed.groupBy("id", "row_hash").agg((F.count("*") > 1).alias("repeated"))
    kept = materialize(kept.join(repeated, ["id", "row_hash"]), spark, "kept-documents")
    found = docs.select(F.struct("*").alias("doc"), *keys).join(kept, ["id", "row_hash"])
    once = found.where("repeated").groupBy("id", "row_hash").agg(F.first("doc").alias("doc"))
    return found.where("not repeated").select("doc.*").union(once.select("doc.*"))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    hashed = materialize(with_simhash(read_raw(spark, root, "documents").select("doc_id", "text"))
                         .select("doc_id", "simhash"), spark, "simhashes-by-document")
    return (hashed.join(near_copy_groups(hashed), "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))
