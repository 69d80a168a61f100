"""Score documents by how much better a target language model predicts them than a background model.

Both models are interpolated bigram models over one vocabulary with the same smoothing, and the
background counts are scaled to the size of the target, so that neither model is sharper only because
it has read more. A document's score is its loss per word under the target model minus that under the
background model; the lower, the closer it is to the target.

All words of all documents are counted. The vocabulary holds the words that make up at least a millionth
of them, which can't be more than a million; other words share one entry. Pairs of words are kept by the
same rule and otherwise follow from their words' frequencies. These shares bound what is broadcast.

Words are runs of letters and digits, A-Z lower-cased. Null and empty texts have no words and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.samples import join_flag
from footfall.llm.words import ALPHANUMERIC, Words, mixed, portions
from footfall.operators.store import materialize
from footfall.sources.raw import read_raw

WORD_SHARE, PAIR_SHARE = 1e-6, 2.5e-7
LOSSES = pa.struct([("n_words", pa.int64()), ("target_loss", pa.float64()), ("background_loss", pa.float64())])


class Counts(NamedTuple):
    """Sorted hashes with each one's count in the target and in all documents."""

    hashes: np.ndarray
    target: np.ndarray
    every: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash, or the last index, which has no counts."""
        at = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[at] == hashes, at, len(self.hashes) - 1)


def vocabulary_ids(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Hashes of the words, with 0 for those outside the sorted vocabulary."""
    hashes = words.hashes()
    if not len(vocabulary):
        return np.zeros(len(hashes), np.uint64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, hashes, np.uint64(0))


def pairs_of(ids: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of successive words of one text, and the index of each pair's second word."""
    second = np.flatnonzero(row[1:] == row[:-1]) + 1
    return mixed(ids[second - 1] * np.uint64(0x9E3779B97F4A7C15) + ids[second]), second


def count_grams(flagged: DataFrame, vocabulary=None) -> DataFrame:
    """(gram, target, every): counts of words, or with a broadcast ``vocabulary`` of pairs, over all rows.

    Each portion of text is counted before its counts are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in portions(batch["text"], 4 << 20):
                words = Words(part, ALPHANUMERIC)
                flags = batch["in_target"].slice(at, len(part)).to_numpy(zero_copy_only=False).astype(bool)
                grams, rows = words.hashes(), words.row
                if vocabulary is not None:
                    grams, second = pairs_of(vocabulary_ids(words, vocabulary.value), words.row)
                    rows = words.row[second]
                unique, where, every = np.unique(grams, return_inverse=True, return_counts=True)
                target = np.bincount(where, flags[rows], len(unique)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(target), pa.array(every)],
                                                 ["gram", "target", "every"])
                at += len(part)

    return (flagged.select("text", "in_target").mapInArrow(count, "gram bigint, target bigint, every bigint")
            .groupBy("gram").agg(F.sum("target").alias("target"), F.sum("every").alias("every")))


def frequent(counts: DataFrame, total: int, share: float) -> Counts:
    """Fetch the grams that make up at least ``share`` of ``total``: never more than 1 / ``share``."""
    table = counts.where(F.col("every") >= max(share * total, 2)).toArrow()
    hashes = table["gram"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Counts(np.append(hashes[order], np.uint64(2**64 - 1)), np.append(table["target"].to_numpy()[order], 0),
                  np.append(table["every"].to_numpy()[order], 0))


class Models(NamedTuple):
    """Target and background model: counts and total numbers of words."""

    words: Counts
    pairs: Counts
    target_total: int
    total: int

    def losses(self, texts: pa.Array, smoothing: float = 50.0) -> list[np.ndarray]:
        """Number of words and the mean loss per word (in nats) under both models, of each text."""
        words = Words(texts, ALPHANUMERIC)
        ids = vocabulary_ids(words, self.words.hashes[:-1])
        at = self.words.find(ids)
        pair, second = pairs_of(ids, words.row)
        pair_at = self.pairs.find(pair)
        n = np.diff(words.bounds)
        result = [n]
        scale = self.target_total / max(self.total, 1)
        for single, double, total, by in ((self.words.target, self.pairs.target, self.target_total, 1.0),
                                          (self.words.every, self.pairs.every, self.total, scale)):
            count = single * by
            count[-1] = max(total * by - count[:-1].sum(), 0)
            chance = (count + 1) / (total * by + len(count))
            value = chance[at]
            value[second] = (double[pair_at] * by + smoothing * value[second]) / (count[at[second - 1]] + smoothing)
            result.append(-np.bincount(words.row, np.log(value), len(n)) / np.maximum(n, 1))
        return result


def fit_models(docs: DataFrame, target_ids: DataFrame) -> Models:
    """Count the documents whose doc_id is in ``target_ids``, and all documents, as target and background."""
    spark = docs.sparkSession
    flagged = join_flag(docs.select("doc_id", "text"), target_ids, "in_target")
    words = materialize(count_grams(flagged), spark, "word-counts")
    target_total, total = (int(x or 0) for x in words.agg(F.sum("target"), F.sum("every")).first())
    vocabulary = frequent(words, total, WORD_SHARE)
    shared = spark.sparkContext.broadcast(vocabulary.hashes[:-1])
    return Models(vocabulary, frequent(count_grams(flagged, shared), total, PAIR_SHARE), target_total, total)


def with_cross_entropy(docs: DataFrame, models: Models, column: str = "losses") -> DataFrame:
    """Add a struct of ``n_words``, ``target_loss`` and ``background_loss``; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.StructArray.from_arrays([pa.array(x) for x in shared.value.losses(part)], fields=list(LOSSES))
                     for part in portions(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], LOSSES)

    return docs.withColumn(column, F.arrow_udf(score, "struct<n_words: bigint, target_loss: double, background_loss: double>")(
        F.col("text").cast("string")))


def score_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """How close every document is to the documents labelled as good, against all documents."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    good = read_raw(spark, root, "labels").where("quality = 1").select("doc_id")
    return (with_cross_entropy(docs, fit_models(docs, good)).select("doc_id", "losses.*")
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")))
