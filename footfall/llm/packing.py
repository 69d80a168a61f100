"""Pack documents into training sequences of one length with little padding.

A document's token ids, followed by an end token, are cut into whole sequences; what is left over is
packed by first-fit decreasing: pieces from long to short, each into the first sequence with room, which
a tournament tree over the free places finds. This runs independently in groups of leftovers that a
hash of the stored row makes up, so neither a frequent source nor a run of copies fills one group.

Where a group's sequences are left with a gap worth filling, the emptiest ones are cut up to fill it.
A group's last sequence is cut into lengths that are powers of two, which batches need not pad.

Null and empty texts consist of the end token alone. Every row is packed, also repeated ones and those
without an id; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tokens import encoder
from footfall.llm.words import portions
from footfall.operators.store import materialize
from footfall.sources.raw import read_raw

#: Tokens of leftovers that are packed together.
GROUP_TOKENS = 1 << 22
PIECE = "start bigint, doc_tokens bigint, ids binary"


class FreePlaces:
    """A tournament tree: each node holds the most free places of any sequence below it."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [length] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Take ``size`` places of the first sequence that has them; its number."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < size:
                at += 1
        sequence = at - self.leaves
        most[at] -= size
        while at > 1:
            at //= 2
            greatest = max(most[2 * at], most[2 * at + 1])
            if most[at] == greatest:
                break
            most[at] = greatest
        return sequence


def pack_pieces(sizes: list[int], length: int, least_gap: int = 32) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, from, up to) for pieces of at most ``length`` tokens.

    Gaps below ``least_gap`` tokens stay as padding; all others are filled, but for sequences whose
    length is a power of two.
    """
    free = FreePlaces(len(sizes), length)
    sequences: list[list[tuple[int, int, int]]] = []
    for piece in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        at = free.take(sizes[piece])
        if at == len(sequences):
            sequences.append([])
        sequences[at].append((piece, 0, sizes[piece]))
    sequences.sort(key=lambda s: -sum(b - a for _, a, b in s))
    first, gap = 0, 0
    while first < len(sequences) - 1:
        gap = length - sum(b - a for _, a, b in sequences[first])
        while gap >= least_gap and first < len(sequences) - 1:
            piece, a, b = sequences[-1].pop()
            cut = max(a, b - gap)
            sequences[first].append((piece, cut, b))
            gap -= b - cut
            if a < cut:
                sequences[-1].append((piece, a, cut))
            elif not sequences[-1]:
                sequences.pop()
        first += 1
    if sequences:
        used = sum(b - a for _, a, b in sequences[-1])
        if length - used >= least_gap:
            sequences += _powers_of_two(sequences.pop(), used)
    return sequences


def _powers_of_two(parts: list[tuple[int, int, int]], used: int) -> list[list[tuple[int, int, int]]]:
    """Cut one sequence into sequences whose lengths are powers of two, the longest first."""
    cut, parts = [], parts[::-1]
    while used:
        left = 1 << (used.bit_length() - 1)
        used -= left
        cut.append([])
        while left:
            piece, a, b = parts.pop()
            upto = min(b, a + left)
            cut[-1].append((piece, a, upto))
            left -= upto - a
            if upto < b:
                parts.append((piece, upto, b))
    return cut


def _tokenised(vocabulary, length: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary.value).encode, np.array([end_id], "<u4")
        for batch in batches:
            at = 0
            for texts in portions(batch["text"], 8 << 20):
                rows, starts, totals, ids = [], [], [], []
                for row, own in enumerate(encode(texts), at):
                    own = np.concatenate([own, end])
                    for start in range(0, len(own), length):
                        rows.append(row)
                        starts.append(start)
                        totals.append(len(own))
                        ids.append(own[start:start + length].tobytes())
                at += len(texts)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(
                    totals, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "doc_tokens", "ids"])

    return cut


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) and their places in sequences of at most ``length`` tokens.

    ``vocabulary`` is the content of a tokenizer file. One row per piece: doc_id, ``start`` in its
    document, ``doc_tokens`` of that document with its end token, ``ids`` (little-endian, 32 bits each),
    ``sequence_id`` and ``offset`` there. Each token is in exactly one piece.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}"
    pieces = materialize(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                         .mapInArrow(_tokenised(shared, length, end_id), schema), spark, "token-pieces")
    size = F.octet_length("ids") / 4
    whole = (pieces.where(size == length)
             .select("*", (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")))
    rest = pieces.where(size < length)
    tokens = int(rest.agg(F.sum(size)).first()[0] or 0)
    group = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(-(-tokens // group_tokens) or 1))

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.select(["doc_id", "start", "doc_tokens", "ids"]).combine_chunks()
        ids, start = group["ids"].to_pylist(), group["start"].to_numpy()
        rows, starts, cut, numbers, offsets = [], [], [], [], []
        for number, parts in enumerate(pack_pieces([len(i) // 4 for i in ids], length)):
            offset = 0
            for piece, a, b in parts:
                rows.append(piece)
                starts.append(int(start[piece]) + a)
                cut.append(ids[piece][4 * a:4 * b])
                numbers.append(((key[0].as_py() << 32) + number) * 2 + 1)
                offsets.append(offset)
                offset += b - a
        packed = group.take(pa.array(rows, pa.int64()))
        return (packed.set_column(1, "start", pa.array(starts, pa.int64())).set_column(3, "ids", pa.array(cut, pa.binary()))
                .append_column("sequence_id", pa.array(numbers, pa.int64())).append_column("offset", pa.array(offsets, pa.int64())))

    packed = (rest.withColumn("group", group).groupBy("group")
              .applyInArrow(pack, f"{schema}, sequence_id bigint, offset bigint"))
    return whole.unionByName(packed)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, input_ids, lengths) of packed pieces; ``lengths`` keeps documents apart in attention masks."""

    def joined(parts: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(b"".join(p), "<u4").astype(np.int32) for p in parts.to_pylist()], pa.list_(pa.int32()))

    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(in_order["ids"].alias("parts"))
            .select("sequence_id", F.arrow_udf(joined, "array<int>")("parts").alias("input_ids"),
                    F.transform("parts", lambda p: (F.octet_length(p) / 4).cast("int")).alias("lengths")))


def pack_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    return pack_documents(read_raw(spark, root, "documents"), vocabulary).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
