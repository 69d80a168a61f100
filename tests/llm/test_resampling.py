"""Importance resampling, against a plain Python version."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import resampling


def runs(text, most):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[k:k + n]) for n in range(1, most + 1) for k in range(len(words) - n + 1)]


TEXTS = [None, "", "...", "One", "the " * 300, "x" * 500 + " é漢 b2", "foul Words, and more; words",
         *(" ".join(f"w{k * j % 97}" for j in range(5 + k % 40)) for k in range(120))]


@pytest.mark.parametrize("most", [1, 3])
def test_buckets_are_those_of_crc32(most):
    bucket, row, n_words = resampling.bucketed(pa.array(TEXTS), most, 1000)
    assert n_words.tolist() == [runs(t, most)[0] for t in TEXTS]
    for k, text in enumerate(TEXTS):
        assert sorted(bucket[row == k].tolist()) == sorted(zlib.crc32(r.encode()) % 1000 for r in runs(text, most)[1])


@pytest.mark.parametrize("most, pivots", [(1, 64), (2, 3)])
def test_draws_equal_a_plain_version(spark, monkeypatch, most, pivots):
    monkeypatch.setattr(resampling, "PIVOTS", pivots)
    ids = [None if k == 9 else 11 if k == 12 else k for k in range(len(TEXTS))]
    texts = [TEXTS[11] if k == 12 else t for k, t in enumerate(TEXTS)]  # row 12 repeats row 11
    target = ["w1 w2 w3 w4", None, "w5 w10 w15"]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id bigint, text string").withColumn("score", F.lit("x"))
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=10,
                              most_words=most, buckets=500, seed=3).collect()
    corpus, goal = (Counter(zlib.crc32(r.encode()) % 500 for t in x for r in runs(t, most)[1]) for x in (texts, target))
    gain = [math.floor(1000 * math.log((goal[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (goal.total() + 500)))) for b in range(500)]
    rows = []
    for k, text in zip(ids, texts, strict=True):
        n, own = runs(text, most)
        h = int(sha256(f"3:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(r.encode()) % 500] for r in own)
        rows.append([k, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n >= 10])
    eligible = sorted((r for r in rows if r[-1]), key=lambda r: (-r[3], r[0] or 0))
    for k in range(len(eligible) * 30 // 100):
        eligible[k][4] = k + 1
    assert sorted(map(str, ([r.doc_id, r.n_features, r.weight, r.score, r["rank"], r.eligible] for r in got))) == sorted(map(str, rows))


def test_equal_scores_go_to_smaller_ids_and_repeated_rows_count_once_each(spark):
    rows = spark.createDataFrame([(k % 50, 7 if k < 150 else 1, True) for k in range(200)], "doc_id int, score bigint, eligible boolean")
    got = resampling.draw(rows, 100).where("rank is not null").collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 101))
    assert [r.doc_id for r in sorted(got, key=lambda r: r["rank"])] == [k // 3 for k in range(100)]
    assert resampling.draw(rows, 0).where("rank is not null").count() == 0 and resampling.draw(rows.limit(0), 0).count() == 0


def test_no_word_counts_without_runs():
    assert resampling.bucket_gains(np.zeros(4, int), np.zeros(4, int)).tolist() == [0, 0, 0, 0]
