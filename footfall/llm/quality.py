"""Quality scores from hashed word n-gram logistic regression.

Weights are learned with follow-the-regularised-leader updates, which leave most of them at zero; a
score is the sum of the weights of a text's n-grams. Null and empty texts get the intercept's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.ftrl import Ftrl, sigmoid
from footfall.llm.samples import fit_in_one_task, labelled_texts, remainder
from footfall.llm.words import ALPHANUMERIC, Words, mixed, portions, runs_of
from footfall.sources.raw import read_raw

THRESHOLD = 0.3

#: Bytes of marks such as %%% or ||, which tell more of a text's quality than its letters do.
MARKS = ~ALPHANUMERIC
MARKS[[9, 10, 11, 12, 13, 32]] = False


class Regression(NamedTuple):
    bias: float
    weight: np.ndarray


def ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed n-gram) pairs without repeats, by text.

    N-grams are single words, pairs of successive words (a word and its own repetition count as one
    pair, whatever the word), and runs of punctuation marks. How often repetitions and marks occur, in
    halvings of the number of words, counts as well.
    """
    words, marks = Words(texts, ALPHANUMERIC), Words(texts, MARKS)
    single = words.hashes()
    pair, first = runs_of(single, words.row, 2)
    again = single[first] == single[first + 1]
    pair[again] = 1
    sign = marks.hashes() ^ np.uint64(0x5A5A)
    n = len(texts)
    share = np.bincount(words.row, minlength=n) + 1
    levels = []
    for k, count in enumerate((np.bincount(words.row[first[again]], minlength=n), np.bincount(marks.row, minlength=n))):
        level = np.clip(np.log2(share / (count + 0.5)), -2, 12).astype(np.int64) + 2
        levels.append(mixed((level + 100 * (k + 1)).astype(np.uint64)))
    rows = np.concatenate([words.row, words.row[first], marks.row, np.arange(n), np.arange(n)])
    hashes = np.concatenate([single, mixed(pair), mixed(sign), *levels]) >> np.uint64(64 - bits)
    pairs = np.unique(rows.astype(np.uint64) << np.uint64(bits) | hashes)
    return (pairs >> np.uint64(bits)).astype(np.int64), (pairs & np.uint64(2**bits - 1)).astype(np.int64)


def fit(texts: pa.Array, labels: np.ndarray, bits: int = 20, epochs: int = 3) -> Regression:
    """Learn the weights, one document at a time in a fixed shuffled order."""
    examples = []
    for part in portions(texts):
        row, at = ngrams(part, bits)
        examples += np.split(at, np.searchsorted(row, np.arange(1, len(part))))
    model, rng = Ftrl(2**bits + 1, rate=0.1, l1=1.0, l2=1.0), np.random.default_rng(1)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            at = np.append(examples[i], 2**bits)
            model.update(at, sigmoid(model.weights(at).sum()) - labels[i])
    weight = model.weights()
    return Regression(float(weight[-1]), weight[:-1].astype(np.float32))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Regression:
    """Fit on at most ``most`` labelled documents (``labels``: doc_id, quality 0/1), in one task.

    ``most`` bounds that task's memory. Without any label every score is 0.5.
    """
    return fit_in_one_task(labelled_texts(docs, labels, "quality", most), fit)


def with_quality(docs: DataFrame, model: Regression, column: str = "quality_score") -> DataFrame:
    """Add the score of each whole text, 0 to 1; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bias, weight = shared.value
        bits = int(weight.size).bit_length() - 1
        for texts in batches:
            parts = []
            for part in portions(texts):
                row, at = ngrams(part, bits)
                parts.append(sigmoid(bias + np.bincount(row, weight[at], len(part))))
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(column, F.arrow_udf(score, "double")(F.col("text").cast("string")))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with a fifth of the ids held out from learning."""
    docs, labels = read_raw(spark, root, "documents"), read_raw(spark, root, "labels")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, labels.where(~held_out))
    return (with_quality(docs.select("doc_id", "text"), model, "score")
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
