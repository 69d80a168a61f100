"""Find passages of benchmarks in training documents, and remove them or the documents.

Every run of ten successive words of a benchmark item is a window; an item of fewer words is one
window. The windows' hashes are broadcast and each document's runs of words are looked up in them; a
hit counts only if the words themselves agree. Benchmarks with more windows than one broadcast may
hold are scanned in blocks, one after another.

Letters A-Z are lower-cased; words are runs of ASCII letters, digits and any other characters outside
ASCII. Null texts have no words and no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.words import ALPHANUMERIC, Words, portions, runs_of
from footfall.operators.store import materialize
from footfall.sources.raw import read_raw

FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"


def benchmark_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Distinct (item_id, n, words) of ``benchmark`` (item_id, text): each window's item, length and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, item in enumerate(batch["item_id"].to_pylist()):
                words = Words(batch["text"].slice(at, 1), ALPHANUMERIC)
                n = min(width, len(words))
                found = {words.text(k, k + n) for k in range(len(words) - n + 1)} if n else ()
                yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(found), pa.string()), "n": pa.array(
                    [n] * len(found), pa.int32()), "words": pa.array(sorted(found), pa.string())})

    return (benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
            .mapInArrow(cut, "item_id string, n int, words string").distinct())


class Windows:
    """Benchmark windows by hash, for lookups of many runs of words at once."""

    def __init__(self, rows: list):
        self.items: dict[str, list[str]] = {}
        lengths: dict[int, set[str]] = {}
        for item, n, words in rows:
            self.items.setdefault(words, []).append(item)
            lengths.setdefault(n, set()).add(words)
        self.hashes = {}
        for n, texts in lengths.items():
            words = Words(pa.array(sorted(texts)), ALPHANUMERIC)
            run, _ = runs_of(words.hashes(), words.row, n)
            known = np.zeros(1 << 20, bool)
            known[run >> np.uint64(44)] = True
            self.hashes[n] = known, np.sort(run)

    def find(self, texts: pa.Array) -> list[dict]:
        """Of each text: its number of words, the spans that windows cover and the windows' items."""
        words = Words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        found = [{"n_words": int(n), "spans": [], "items": set()} for n in np.diff(words.bounds)]
        hits = []
        for n, (known, exact) in self.hashes.items():
            run, first = runs_of(hashes, words.row, n)
            maybe = np.flatnonzero(known[run >> np.uint64(44)])
            at = np.minimum(np.searchsorted(exact, run[maybe]), len(exact) - 1)
            hits += [(int(k), n) for k in first[maybe[exact[at] == run[maybe]]]]
        for k, n in sorted(hits):
            items = self.items.get(words.text(k, k + n))
            if items:
                row = int(words.row[k])
                spans, k = found[row]["spans"], k - int(words.bounds[row])
                found[row]["items"].update(i for i in items if i is not None)
                if spans and k <= spans[-1]["last"] + 1:
                    spans[-1]["last"] = max(spans[-1]["last"], k + n - 1)
                else:
                    spans.append({"first": k, "last": k + n - 1})
        return [x | {"items": sorted(x["items"])} for x in found]


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, most: int = 500_000,
                        column: str = "benchmark_hits") -> DataFrame:
    """Add a struct with a document's number of words, its hit spans (word positions) and the items hit.

    A broadcast holds about ``most`` windows. A column of that name is replaced; all rows are returned.
    """
    spark = docs.sparkSession
    windows = materialize(benchmark_windows(benchmark, width), spark, "benchmark-windows")
    blocks = -(-windows.count() // most) or 1
    found, rest = [], docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        rest = rest.withColumn(f"found{block}", F.arrow_udf(_finder(shared), FOUND)("text"))
        rest = materialize(rest, spark, "scanned-documents") if blocks > 1 else rest
        found.append(F.col(f"found{block}"))
    hits = found[0] if blocks == 1 else F.struct(
        found[0]["n_words"].alias("n_words"), F.concat(*(f["spans"] for f in found)).alias("spans"),
        F.array_distinct(F.concat(*(f["items"] for f in found))).alias("items"))
    return rest.select("doc", hits.alias("hits")).select(
        *(F.col("doc")[c].alias(c) for c in docs.columns if c != column), F.col("hits").alias(column))


def _finder(shared):
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = Windows(shared.value)
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                          ("items", pa.list_(pa.string()))])
        for texts in batches:
            yield pa.array([x for part in portions(texts) for x in windows.find(part)], kind)

    return find


def hit_words(hits: Column) -> Column:
    """Number of words inside any hit span; spans of different blocks may overlap."""
    places = F.transform(hits["spans"], lambda s: F.sequence(s["first"], s["last"]))
    return F.when(F.size(hits["spans"]) == 0, 0).otherwise(F.size(F.array_distinct(F.flatten(places)))).cast("bigint")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Keep the documents without any benchmark window."""
    hits = with_benchmark_hits(docs.select(F.struct("*").alias("doc"), "text"), benchmark, width, column="hits")
    return hits.where(F.size("hits.spans") == 0).select("doc.*")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Keep all documents, without the words in benchmark windows and what stands between these words."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for at, (text, hits) in enumerate(zip(texts.to_pylist(), spans.to_pylist(), strict=True)):
            if hits:
                words, raw = Words(texts.slice(at, 1), ALPHANUMERIC), text.encode()
                parts, after = [], 0
                for s in sorted(hits, key=lambda s: s["first"]):
                    parts.append(raw[after:max(after, words.start[s["first"]])])
                    after = max(after, int(words.end[s["last"]]))
                text = b"".join([*parts, raw[after:]]).decode()
            kept.append(text)
        return pa.array(kept, pa.string())

    hits = with_benchmark_hits(docs, benchmark, width, column="_hits")
    return hits.withColumn("text", F.arrow_udf(cut, "string")("text", "_hits.spans")).drop("_hits")


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in a benchmark, and in which items."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    hits = with_benchmark_hits(docs, read_raw(spark, root, "benchmark"), column="hits")
    n_hit = hit_words(F.col("hits"))
    return hits.select("doc_id", F.col("hits.n_words").alias("n_words"), n_hit.alias("n_hit"),
                       F.size("hits.items").cast("bigint").alias("n_items"),
                       F.sha2(F.concat_ws(",", F.array_sort("hits.items")), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))
