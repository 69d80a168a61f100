"""Packed sequences give back every document's tokens, with little padding."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from footfall.llm import packing
from footfall.llm.tokens import encoder

SCHEMA = "doc_id bigint, text string, start int"


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_the_tokenizer(vocabulary):
    # Made-up texts around every kind of word border.
    rng = random.Random(1)
    signs = " \n\t\r 　\x85\x1c\0.,'_!<|sdab1²é漢-"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 12))) for _ in range(5000)]
    texts += ["", None, "it's we'll  '", "a<|endoftext|>b <|endoftext|>", "word " * 3000, "x" * 5000, "one\n\ntwo\n three.\nFour"]
    own = encoder(vocabulary)
    want = [e.ids for e in own.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for _ in range(2):  # the second time from the words kept
        assert [i.tolist() for i in own.encode(pa.array(texts))] == want


def test_pieces_go_into_the_first_sequence_with_room():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randrange(1, 101) for _ in range(rng.randrange(0, 60))]
        room, want = [], []
        for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
            at = next((i for i, r in enumerate(room) if r >= sizes[k]), len(room))
            if at == len(room):
                room.append(100)
                want.append([])
            room[at] -= sizes[k]
            want[at].append((k, 0, sizes[k]))
        assert sorted(packing.pack_pieces(sizes, 100, least_gap=101)) == sorted(want)


def test_gaps_are_filled_from_the_emptiest_sequences():
    for sizes in ([60] * 31, [100] * 3, [1], [99, 3, 3], [51] * 8):
        packed = packing.pack_pieces(sizes, 100, least_gap=5)
        pieces = sorted(p for s in packed for p in s)
        for k, size in enumerate(sizes):
            own = [(a, b) for piece, a, b in pieces if piece == k]
            assert own[0][0] == 0 and own[-1][1] == size and all(x[1] == y[0] for x, y in zip(own, own[1:]))
        used = [sum(b - a for _, a, b in s) for s in packed]
        assert all(95 < u <= 100 or u & (u - 1) == 0 for u in used)


@pytest.mark.parametrize("group_tokens", [1 << 22, 3000])
def test_sequences_give_back_all_tokens(spark, vocabulary, group_tokens):
    texts = [None, "", " ", "word " * 2500, *(f"copy of {k % 3} " * (k % 3 * 40 + 1) for k in range(90)), "漢字 テスト " * 700]
    docs = spark.createDataFrame([(None if k == 5 else k, t, 7) for k, t in enumerate(texts)], SCHEMA)
    docs = docs.union(docs.where("doc_id = 10"))
    packed = packing.pack_documents(docs, vocabulary, length=512, group_tokens=group_tokens)
    pieces = [p.asDict() | {"ids": np.frombuffer(p.ids, "<u4").tolist()} for p in packed.collect()]
    pieces = [Row(**p) for p in pieces]
    own = encoder(vocabulary)
    want = {k: [*i.tolist(), 1] for k, i in enumerate(own.encode(pa.array(texts)))}
    by_id = {}
    for p in pieces:
        by_id.setdefault(p.doc_id, []).append(p)
    assert set(by_id) == {None, *want} - {5}
    for k, parts in by_id.items():
        tokens = want[5 if k is None else k]
        times = 2 if k == 10 else 1
        assert sum(len(p.ids) for p in parts) == times * len(tokens) and {p.doc_tokens for p in parts} == {len(tokens)}
        assert all(tokens[p.start:p.start + len(p.ids)] == p.ids for p in parts)
    rows = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    total = padding = 0
    for r in rows.values():
        own_pieces = sorted((p.offset, p.ids) for p in pieces if p.sequence_id == r.sequence_id)
        assert [i for _, ids in own_pieces for i in ids] == r.input_ids and sum(r.lengths) == len(r.input_ids) <= 512
        assert [o for o, _ in own_pieces] == [sum(r.lengths[:k]) for k in range(len(r.lengths))]
        total += len(r.input_ids)
        padding += 0 if len(r.input_ids).bit_count() == 1 else 512 - len(r.input_ids)
    assert padding < 0.05 * total
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
