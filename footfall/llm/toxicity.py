"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms. The factorization machine also gives each term a
short vector, and the product of two terms' vectors weighs the pair, so that a mild insult next to
the mention of a group can count for more than both alone.

Null and empty texts have no terms and get the score of the intercept.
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
from footfall.llm.words import ALPHANUMERIC, Words, portions
from footfall.sources.raw import read_raw

THRESHOLD = 0.7


class Machine(NamedTuple):
    """``bias``, a weight and a vector for each hashed term; absent terms have zeros."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray


def terms(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed term) pairs without repeats, by text.

    The terms are the words and the first four bytes of longer words, which inflected and compound
    forms of a word share.
    """
    words = Words(texts, ALPHANUMERIC)
    long = np.flatnonzero(words.end - words.start > 4)
    stems = words.hashes(words.start[long], words.start[long] + 4) ^ np.uint64(0xA5A5)
    hashes = np.concatenate([words.hashes(), stems]) >> np.uint64(64 - bits)
    pairs = np.unique(np.concatenate([words.row, words.row[long]]).astype(np.uint64) << np.uint64(bits) | hashes)
    return (pairs >> np.uint64(bits)).astype(np.int64), (pairs & np.uint64(2**bits - 1)).astype(np.int64)


def margins(machine: Machine, texts: pa.Array) -> np.ndarray:
    """The machine's value of each text: bias, weights, and all pairs of terms in linear time."""
    bits = int(machine.weight.size).bit_length() - 1
    row, at = terms(texts, bits)
    n = len(texts)
    own = machine.weight - 0.5 * (machine.vector**2).sum(axis=0)
    total = machine.bias + np.bincount(row, own[at], n)
    for factor in machine.vector:
        total += 0.5 * np.bincount(row, factor[at], n) ** 2
    return total


def relevance(examples: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """How surely each term alone goes with one of the labels, 0 to 1, from its likelihood ratio.

    Used as the input values of the single weights. Common words that say nothing get about 0, so that long
    harmless texts don't add up thousands of small weights.
    """
    toxic = [e for e, label in zip(examples, labels, strict=True) if label]
    seen = np.bincount(np.concatenate([*examples, np.empty(0, np.int64)]), minlength=size)
    bad = np.bincount(np.concatenate([*toxic, np.empty(0, np.int64)]), minlength=size)
    share = np.clip(len(toxic) / max(len(examples), 1), 1e-6, 1 - 1e-6)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(bad > 0, bad * np.log(bad / (seen * share)), 0)
                     + np.where(seen > bad, (seen - bad) * np.log((seen - bad) / (seen * (1 - share))), 0))
    value = (np.nan_to_num(ratio) / (np.nan_to_num(ratio) + 8)) ** 2
    return np.where(value > 0.02, value, 0)


def learn(examples: list[np.ndarray], labels: np.ndarray, size: int, factors: int = 4, epochs: int = 8, rate: float = 0.05,
          toxic_weight: float = 3.0, least: int = 3, neutral: float = 0.2) -> Machine:
    """Learn a machine from hashed terms; single weights by regularised-leader updates, vectors by scaled gradient steps.

    Every term of at least ``least`` texts has a vector, whatever it says alone, since a pair can tell what
    neither of its terms does; such terms enter with the value ``neutral``. Toxic examples, the rarer
    ones, count ``toxic_weight`` times.
    """
    rng = np.random.default_rng(1)
    value = np.append(relevance(examples, labels, size), 1)
    common = np.bincount(np.concatenate([*examples, np.empty(0, np.int64)]), minlength=size) >= least
    entry = np.where(common, np.maximum(value[:-1], neutral), 0)[:, None]
    singles = [np.append(at[value[at] > 0], size) for at in examples]
    paired = [at[common[at]] for at in examples]
    linear = Ftrl(size + 1, rate=2.0, l1=0.1, l2=0.01)
    vector, seen = rng.normal(0, 0.01, (size, factors)), np.full((size, factors), 1e-2)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            single, at = singles[i], paired[i]
            x = entry[at]
            own = vector[at] * x
            sums = own.sum(axis=0)
            margin = linear.weights(single) @ value[single] + 0.5 * (sums @ sums - np.einsum("ij,ij->", own, own))
            wrong = (sigmoid(margin) - labels[i]) * (toxic_weight if labels[i] else 1)
            linear.update(single, wrong * value[single])
            step = wrong * x * (sums - own) + 1e-4 * vector[at]
            scale = seen[at] + step**2
            seen[at] = scale
            vector[at] -= rate * step / np.sqrt(scale)
    weight = linear.weights() * value
    return Machine(float(weight[-1]), weight[:-1].astype(np.float32), (vector * entry).T.astype(np.float32))


def calibration(values: np.ndarray, labels: np.ndarray, usual: float) -> tuple[float, float]:
    """Slope (0 to 4) and offset that turn a machine's values of texts it has not learned from into log odds.

    Where the values say nothing about the labels, the slope is near 0 and every text gets the share of
    toxic ones. Few texts move them little from 0 and ``usual``, the log odds over all labels.
    """
    x, at, start, ridge = np.stack([values, np.ones(len(values))]), np.array([0, usual]), np.array([0, usual]), np.array([0.5, 0.2])
    for _ in range(50):
        chance = sigmoid(at @ x)
        curve = (x * (chance * (1 - chance))) @ x.T + np.diag(ridge)
        at = at - np.clip(np.linalg.solve(curve, x @ (chance - labels) + ridge * (at - start)), -1, 1)
        at[0] = np.clip(at[0], 0, 4)
    return float(at[0]), float(at[1])


def fit(texts: pa.Array, labels: np.ndarray, bits: int = 18, **settings) -> Machine:
    """A machine learned from all texts, whose scale comes from one that has not seen every fifth of them."""
    examples = []
    for part in portions(texts):
        row, at = terms(part, bits)
        examples += np.split(at, np.searchsorted(row, np.arange(1, len(part))))
    last = np.arange(len(examples)) % 5 == 4
    trial = learn([e for e, out in zip(examples, last, strict=True) if not out], labels[~last], 2**bits, **settings)
    usual = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    slope, offset = calibration(margins(trial, texts.filter(pa.array(last, pa.bool_()))), labels[last], usual)
    machine = learn(examples, labels, 2**bits, **settings)
    return Machine(slope * machine.bias + offset, slope * machine.weight, np.sqrt(np.float32(slope)) * machine.vector)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Machine:
    """Fit a machine on at most ``most`` labelled documents (``labels``: doc_id, toxic 0/1).

    The fit runs in one task; ``most`` bounds its memory. Without any label every score is 0.5.
    A few dozen labels are too few to tell chance from meaning: where half of them are toxic, harmless texts
    can then score high.
    """
    return fit_in_one_task(labelled_texts(docs, labels, "toxic", most), fit)


def with_toxicity(docs: DataFrame, machine: Machine, column: str = "toxicity") -> DataFrame:
    """Add the score of each whole text, 0 to 1; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [sigmoid(margins(shared.value, part)) for part in portions(texts)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(column, F.arrow_udf(score, "double")(F.col("text").cast("string")))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a third of the ids held out from learning."""
    docs, labels = read_raw(spark, root, "documents"), read_raw(spark, root, "labels")
    held_out = remainder(F.col("doc_id"), 3) == 1
    machine = fit_toxicity(docs, labels.where(~held_out))
    return (with_toxicity(docs.select("doc_id", "text"), machine, "score")
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents whose toxicity, learned from those of them that have labels, is under ``threshold``."""
    scored = with_toxicity(docs.select(F.struct("*").alias("doc"), "text"), fit_toxicity(docs, labels), "score")
    return scored.where(F.col("score") < threshold).select("doc.*")
