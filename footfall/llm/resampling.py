"""Draw documents that resemble a target: importance resampling over hashed words.

Runs of words are hashed into buckets. A bucket's gain is the logarithm of how much more frequent it is
in the target than in the corpus; a document weighs the sum of its runs' gains. Adding Gumbel noise from
a hash of the id and taking the highest scores draws documents without replacement by their weights.

The lowest score that is still drawn is found without sorting the corpus: random documents are pivots,
the documents before, at and after each pivot are counted, and the search goes on between the two pivots
around the wanted place. Only the drawn documents are sorted.

Letters A-Z are lower-cased; words are runs of ASCII letters, digits and any other characters outside
ASCII. Null texts have no words; a null id is hashed as empty text and comes first among equal scores.
Repeated rows are drawn one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.places import numbered
from footfall.llm.words import ALPHANUMERIC, Words, portions
from footfall.operators.store import materialize
from footfall.sources.raw import read_raw

BUCKETS = 10_000
#: Bytes of a word that are hashed for all words at once; longer words are hashed one by one.
_LONG = 64
#: Pivots of one pass. Each pass leaves about one in so many documents.
PIVOTS = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def extended_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of many byte strings at once: continue each ``crc`` with ``data[start:end]``."""
    state = ~crc
    size = end - start
    long = np.flatnonzero(size > _LONG)
    left = np.flatnonzero((size > 0) & (size <= _LONG))
    for k in range(_LONG):
        if not len(left):
            break
        old = state[left]
        state[left] = _CRC[(old ^ data[start[left] + k]) & 255] ^ (old >> 8)
        left = left[size[left] > k + 1]
    for k in long:
        state[k] = ~np.uint32(zlib.crc32(data[start[k]:end[k]], int(crc[k])))
    return ~state


def bucketed(texts: pa.Array, most_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, row) of every run of one to ``most_words`` words joined by blanks, and each text's number of words."""
    words = Words(texts, ALPHANUMERIC)
    first, crc = np.arange(len(words)), np.zeros(len(words), np.uint32)
    found, rows = [], []
    for n in range(most_words):
        if n:  # continue each run with a blank and the next word of its text
            goes_on = first + n < words.bounds[words.row[first] + 1]
            first, crc = first[goes_on], crc[goes_on]
            crc = extended_crc(crc, np.array([32], np.uint8), np.zeros_like(first), np.ones_like(first))
        crc = extended_crc(crc, words.data, words.start[first + n], words.end[first + n])
        found.append(crc % np.uint32(buckets))
        rows.append(words.row[first])
    return np.concatenate(found), np.concatenate(rows), np.diff(words.bounds)


def bucket_counts(docs: DataFrame, most_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all ``docs`` (text) fall into each bucket; every task sends its sums only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in portions(batch["text"]):
                total += np.bincount(bucketed(texts, most_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "runs": pa.array(total[used], pa.int64())})

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket bigint, runs bigint")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():  # one row per bucket at most
        total[row.bucket] = row.runs
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of every bucket in thousandths, with one run added to each bucket of both."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, most_words: int = 1, column: str = "weights") -> DataFrame:
    """Add a struct of a document's ``n_words``, ``n_features`` (runs of words) and ``weight``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for batch in batches:
            parts = []
            for texts in portions(batch):
                bucket, row, n_words = bucketed(texts, most_words, len(own))
                sums = np.bincount(row, own[bucket], len(texts)).astype(np.int64)
                parts.append(np.stack([n_words, np.bincount(row, minlength=len(texts)), sums]))
            found = np.concatenate([*parts, np.empty((3, 0), np.int64)], axis=1)
            yield pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in found], ["n_words", "n_features", "weight"])

    kind = "struct<n_words: bigint, n_features: bigint, weight: bigint>"
    return docs.withColumn(column, F.arrow_udf(weigh, kind)(F.col("text").cast("string")))


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths from a hash of the seed and the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def _key(row=None, kinds: dict[str, str] | None = None) -> Column:
    """The order of drawn documents: high scores first, then small ids, then repeated rows by number."""
    return F.struct(*(F.col(c) if row is None else F.lit(row[c]).cast(kinds[c]).alias(c) for c in ("low", "doc_id", "number")))


def select_key(rows: DataFrame, k: int) -> Column:
    """The ``k``-th smallest (low, doc_id, number) of ``rows``, from 1; there must be that many, and no two alike."""
    kinds = dict(rows.dtypes)
    rows, attempt = rows.select("low", "doc_id", "number"), 0
    while True:
        attempt += 1
        pivots = (rows.orderBy(F.xxhash64("number", F.lit(attempt)), "number").limit(PIVOTS)
                  .orderBy("low", "doc_id", "number").collect())
        keys = [_key(p, kinds) for p in pivots]
        upto = F.size(F.filter(F.array(*keys), lambda p: p <= _key())).alias("upto")
        at = F.array_contains(F.array(*keys), _key()).alias("at")
        counts = {(r.upto, r.at): r["count"] for r in rows.groupBy(upto, at).count().collect()}
        for place in range(len(pivots) + 1):
            if place and k <= 1:
                return keys[place - 1]
            k -= place > 0  # the pivot itself
            between = counts.get((place, False), 0)
            if k <= between:
                if place:
                    rows = rows.where(_key() > keys[place - 1])
                if place < len(pivots):
                    rows = rows.where(_key() < keys[place])
                break
            k -= between


def draw(rows: DataFrame, k: int) -> DataFrame:
    """Add ``rank`` (from 1) of the ``k`` highest ``score`` among the ``eligible`` rows; null for all others.

    Equal scores are drawn by smaller doc_id. Columns ``low``, ``number`` and ``all`` are used in between.
    """
    spark = rows.sparkSession
    stored = materialize(rows.withColumn("low", -F.col("score")).withColumn("number", F.monotonically_increasing_id()), spark, "scores")
    if k < 1:
        return stored.select(*rows.columns, F.lit(None).cast("bigint").alias("rank"))
    drawn = F.col("eligible") & (_key() <= select_key(stored.where("eligible"), k))
    winners = numbered(stored.where(drawn).withColumn("all", F.lit(0)), "all", ["low", "doc_id", "number"], "drawn-documents")
    return (winners.select(*rows.columns, (F.col("place") + 1).cast("bigint").alias("rank"))
            .unionByName(stored.where(~drawn).select(*rows.columns, F.lit(None).cast("bigint").alias("rank"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the ``docs`` with ``least_words`` words or more so that they resemble ``target`` (text).

    Returns doc_id, n_words, n_features, weight, score, eligible and rank of every document.
    """
    gains = bucket_gains(bucket_counts(docs, most_words, buckets), bucket_counts(target, most_words, buckets))
    scored = (with_weights(docs.select("doc_id", "text"), gains, most_words).select("doc_id", "weights.*")
              .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
              .withColumn("eligible", F.col("n_words") >= least_words))
    scored = materialize(scored, docs.sparkSession, "document-weights")
    return draw(scored, scored.where("eligible").count() * percent // 100)


def resample_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents that resembles the benchmark's texts."""
    return resample(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
