"""Labelled documents to learn from, of bounded number, and models fitted on them in one Spark task."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``; decides which rows are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(-1))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, chosen by a hash of their ids.

    Rows without an id or a 0/1 label are left out. The chosen ids are at most ``most`` rows, which
    bounds their broadcast; all of them are taken where there are fewer.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_in_one_task(rows: DataFrame, fit: Callable[[pa.Array, np.ndarray], Any]) -> Any:
    """Run ``fit(texts, labels)`` over a bounded number of rows on an executor and return its model."""

    def work(batches):
        parts = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(parts) if parts else pa.table({"text": pa.array([], pa.string()),
                                                                     "label": pa.array([], pa.int32())})
        order = np.lexsort((table["label"].to_numpy(), [hash_of(t) for t in table["text"].to_pylist()]))
        table = table.take(pa.array(order))
        model = fit(table["text"].combine_chunks(), table["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    row = rows.repartition(1).mapInArrow(work, "model binary").first()
    return pickle.loads(row["model"]) if row else fit(pa.array([], pa.string()), np.empty(0, np.int64))


def hash_of(text: str | None) -> int:
    """A fixed order for texts, so that a fit doesn't depend on the order in which rows arrive."""
    import xxhash

    return xxhash.xxh64_intdigest((text or "").encode("utf-8", "replace"), 7) >> 1


def join_flag(docs: DataFrame, ids: DataFrame, column: str, most: int = 2_000_000) -> DataFrame:
    """Add whether a document's doc_id is among ``ids`` (doc_id), without moving the texts if that can be helped.

    The ids are broadcast if they are at most ``most`` (about 100 MB), else both sides are shuffled.
    """
    ids = ids.where("doc_id is not null").select("doc_id").distinct().withColumn(column, F.lit(True))
    small = ids.limit(most + 1).count() <= most
    return (docs.join(F.broadcast(ids) if small else ids, "doc_id", "left")
            .withColumn(column, F.coalesce(column, F.lit(False))))


def join_texts(pairs: DataFrame, docs: DataFrame, key: str, most: int = 1_000_000) -> DataFrame:
    """Add ``<key>_text``, the text of the document whose doc_id is in ``key``; broadcasts at most ``most`` pairs."""
    small = pairs.limit(most + 1).count() <= most
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias(key), F.col("text").alias(f"{key}_text"))
    return texts.join(F.broadcast(pairs) if small else pairs, key)
