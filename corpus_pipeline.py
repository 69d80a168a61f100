"""The document pipeline: from raw documents to balanced shards without toxic text, near copies or benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.decontaminate import drop_contaminated
from footfall.llm.mixing import mix_sources
from footfall.llm.sharding import with_shards
from footfall.llm.simhash import drop_near_copies
from footfall.llm.toxicity import drop_toxic
from footfall.operators.store import materialize
from footfall.sources.raw import read_raw


def without_toxic_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the toxicity machine rejects."""
    return drop_toxic(docs, read_raw(spark, root, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: three-word shingles, at most two bits apart."""
    return drop_near_copies(docs, shingle=3, max_bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    return drop_contaminated(docs, read_raw(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources up to twice, in the order of the mixture; every document stays at least once."""
    return mix_sources(docs, max_epochs=2).orderBy("due", "turn").select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document; no shard exceeds its byte limit."""
    return with_shards(docs)


STAGES = [
    ("toxicity", without_toxic_text),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("mixture", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to shared storage and read again."""
    docs = read_raw(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), spark, name.replace(" ", "-"))
    return docs
