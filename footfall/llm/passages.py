"""Passages that occur, word for word or nearly so, in several documents.

A document is read as a sequence of hashed five-word shingles. For each of a few hash functions, the
shingle with the smallest value splits the sequence into a left and a right part, those split again, and
so on: a Cartesian tree. Every part that is long enough for a passage is a compact window, which stands
for all passages in it that hold its smallest shingle. Two copies of a passage have the same smallest
shingle, so their windows meet; each window is also keyed by the next smallest shingle within half a
passage before or after, which keeps texts apart that only share a few words. As neither depends on a
distance, words may be changed, inserted or deleted between the two.

Within each key, documents are compared with the first and the last of the key's documents, never with
all others, so that a passage in very many documents costs one or two comparisons for each. A key can
stand for a common line, though, inside different passages. Where a document of a key shares no passage
with the first or last one, the key's documents are keyed anew by all that stands around the line: every
run as long as a passage, so that word for word copies always meet, and every run of the length that a
few changed words leave whole. The compared documents are verified in full: a passage is a stretch of which the given share
of shingles, and at least the given number of words, also stands in the other document.

Letters A-Z are lower-cased. Null texts have no words; rows without a doc_id are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.samples import join_texts
from footfall.llm.words import ALPHANUMERIC, Words, mixed, portions, runs_of
from footfall.operators.store import materialize
from footfall.sources.raw import read_raw

SHINGLE = 5
#: Words in a row that a passage with a fifth of its shingles changed still shares with its copy.
UNCHANGED = 15
SPAN = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("similarity", pa.float64())])
SPANS = "array<struct<first_word: bigint, last_word: bigint, similarity: double>>"


def smallest_shingles(hashes: np.ndarray, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the smallest shingle of each compact window of at least ``width`` shingles, and all shingles' values.

    Equal shingles are told apart by their places, in random order, so that repetitive texts don't make
    the tree deep.
    """
    place = mixed(np.arange(len(hashes), dtype=np.uint64) + np.uint64(seed)) >> np.uint64(40)
    value = mixed(hashes ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) & np.uint64(2**64 - 2**24)
    order = value | place
    found, parts = [], [(0, len(hashes))]
    while parts:
        first, after = parts.pop()
        if after - first >= width:
            at = first + int(order[first:after].argmin())
            found.append(at)
            parts += (first, at), (at + 1, after)
    return np.array(found, np.int64), value


def window_keys(docs: DataFrame, words: int, functions: int) -> DataFrame:
    """(key, doc_id, at): each document's compact windows, keyed by smallest shingle, at word ``at``, and the next on either side."""
    width = words - SHINGLE + 1
    half = max(1, (width - 1) // 2 - 2)
    aside = np.arange(half)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in portions(batch["text"]):
                found, ids, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                text = Words(part, ALPHANUMERIC)
                shingles, first = runs_of(text.hashes(), text.row, SHINGLE)
                bounds = np.searchsorted(first, text.bounds)
                for row, doc in enumerate(batch["doc_id"].slice(at, len(part)).to_pylist()):
                    own = shingles[bounds[row]:bounds[row + 1]]
                    for f in range(functions if len(own) >= width else 0):
                        smallest, value = smallest_shingles(own, width, f + 1)
                        for start in (-half, 1):
                            inside = smallest[(smallest + start >= 0) & (smallest + start + half <= len(own))]
                            beside = value[inside[:, None] + (start + aside)].min(axis=1)
                            found.append(mixed(own[inside] + np.uint64(start + half + 1) * beside))
                            ids.append(np.full(len(inside), doc, np.int64))
                            places.append(inside)
                at += len(part)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids)),
                                                  pa.array(np.concatenate(places))], ["key", "doc_id", "at"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(keys, "key bigint, doc_id bigint, at bigint"))


def surrounding_keys(places: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(key, doc_id): hashes of the passages that hold a place of ``places`` (doc_id, at), and of shorter runs in them."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc in enumerate(batch["doc_id"].to_pylist()):
                text = Words(batch["doc_id_text"].slice(row, 1), ALPHANUMERIC)
                hashes, at = text.hashes(), np.array(batch["places"][row].as_py())
                found = []
                for length in (words, UNCHANGED):
                    runs = runs_of(hashes, text.row, length)[0]
                    steps = np.zeros(len(hashes) + 1, np.int64)
                    np.add.at(steps, np.maximum(at + SHINGLE - words, 0), 1)
                    np.add.at(steps, np.minimum(at + words - length + 1, len(hashes)), -1)
                    found.append(runs[np.cumsum(steps)[:len(runs)] > 0])
                part = np.unique(np.concatenate(found))
                yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(np.full(len(part), doc, np.int64))],
                                                 ["key", "doc_id"])

    by_doc = places.groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    return join_texts(by_doc, texts, "doc_id").mapInArrow(keys, "key bigint, doc_id bigint")


def shingles_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingles of each text; texts that occur several times are read once."""
    texts = texts.dictionary_encode("encode")
    found = []
    for part in portions(texts.dictionary):
        text = Words(part, ALPHANUMERIC)
        shingles, first = runs_of(text.hashes(), text.row, SHINGLE)
        bounds = np.searchsorted(first, text.bounds)
        found += [shingles[start:end] for start, end in pairwise(bounds)]
    return (found[i] for i in texts.indices.to_pylist())


def shared_spans(shingles: np.ndarray, other: np.ndarray, width: int, similarity: float) -> list[dict]:
    """Stretches of ``width`` shingles or more of which at least ``similarity`` also occur in ``other``.

    A stretch starts and ends with a shared shingle. One with too few shared ones is cut at its longest gap
    until its parts suffice or are too short, so a passage is found however changed the text around it is.
    """
    places, spans = np.flatnonzero(np.isin(shingles, other)), []
    parts = [(0, len(places))]
    while parts:
        first, after = parts.pop()
        if after - first < width * similarity:
            continue
        total, count = int(places[after - 1] - places[first]) + 1, after - first
        if count >= similarity * total:
            if total >= width:
                spans.append({"first_word": int(places[first]), "last_word": int(places[after - 1]) + SHINGLE - 1,
                              "similarity": count / total})
            continue
        gaps = np.diff(places[first:after])
        middle = np.abs(np.arange(len(gaps)) - len(gaps) / 2)
        cut = first + int((gaps - middle / (len(gaps) + 1)).argmax()) + 1
        parts += (cut, after), (first, cut)
    return spans


def ends_of(keys: DataFrame) -> DataFrame:
    """(key, a, b): first and last document of each key that several documents have."""
    return keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")


def pairs_with_ends(keys: DataFrame) -> DataFrame:
    """(a, b, doc_id): each document of ``keys`` (doc_id, a, b) with the first and the last one of its keys.

    ``doc_id`` is the one of the two that was compared with an end. An end can have very many pairs, other documents have few.
    """
    return (keys.select("doc_id", F.explode(F.array("a", "b")).alias("other_id")).where("doc_id <> other_id")
            .groupBy(F.least("doc_id", "other_id").alias("a"), F.greatest("doc_id", "other_id").alias("b")).agg(F.max("doc_id").alias("doc_id")))


def passages_of_pairs(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The passages of ``width`` shingles or more that the documents of each pair (a, b, doc_id) share, from both sides.

    Each pair takes the text of its end along to its ``doc_id``, so that only one text a pair is moved.
    """
    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for one, two in zip(shingles_of(left), shingles_of(right), strict=True):
            spans = [shared_spans(one, two, width, similarity), shared_spans(two, one, width, similarity)]
            found.append(spans if all(spans) else [[], []])  # not a passage if its shingles lie scattered in the other text
        return pa.array(found, pa.list_(pa.list_(SPAN)))

    turned = pairs.select("doc_id", F.when(F.col("doc_id") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("end"))
    both = join_texts(turned, texts, "end").join(texts, "doc_id")
    spans = both.select("doc_id", "end", F.arrow_udf(verify, f"array<{SPANS}>")("text", "end_text").alias("spans"))
    sides = F.explode(F.array(F.struct("doc_id", F.col("end").alias("other_id"), F.col("spans")[0].alias("spans")),
                              F.struct(F.col("end").alias("doc_id"), F.col("doc_id").alias("other_id"), F.col("spans")[1].alias("spans"))))
    return spans.select(sides.alias("s")).select("s.doc_id", "s.other_id", F.explode("s.spans").alias("p")).select("doc_id", "other_id", "p.*")


def repeated_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, functions: int = 4) -> DataFrame:
    """(doc_id, other_id, first_word, last_word, similarity): passages of ``words`` or more that another document has.

    Word positions count from 0. With four hash functions, about one in a hundred passages of minimal
    length is missed if a word of it is replaced, inserted or deleted; longer ones have more windows.
    """
    spark, width = docs.sparkSession, words - SHINGLE + 1
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keys = materialize(window_keys(docs, words, functions), spark, "window-keys")
    shared = materialize(keys.join(materialize(ends_of(keys), spark, "shared-windows"), "key"), spark, "shared-window-keys")
    pairs = materialize(pairs_with_ends(shared), spark, "compared-documents")
    found = materialize(passages_of_pairs(pairs, texts, width, similarity), spark, "passages")

    # Up to three documents have all been compared with each other.
    crowded = shared.join(shared.groupBy("key").count().where("count > 3"), "key").select("key", "doc_id", "at")
    covered = found.select(F.col("doc_id").alias("of"), "first_word", "last_word").distinct()
    alone = crowded.join(covered, (F.col("doc_id") == F.col("of")) & F.col("at").between(
        F.col("first_word"), F.col("last_word") - SHINGLE + 1), "left_anti").select("key").distinct()
    split = materialize(surrounding_keys(crowded.join(alone, "key"), texts, words), spark, "surrounding-keys")
    more = pairs_with_ends(split.join(ends_of(split), "key")).join(pairs, ["a", "b"], "left_anti")
    more = materialize(more, spark, "more-compared-documents")
    return found.union(passages_of_pairs(more, texts, width, similarity))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that documents share."""
    return repeated_passages(read_raw(spark, root, "documents"))
