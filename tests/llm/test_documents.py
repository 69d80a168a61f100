"""Corpus operators on small rows, against plain Python versions of what they compute."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm import components, decontaminate, language_model, licences, mixing, order_minhash, passages, quality, sharding
from footfall.llm import simhash, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    return " ".join(f"w{(seed * 7919 + k * k * 31 + k * seed) % 5000}" for k in range(n))


def table(spark, texts, source="s", **more):
    rows = [(k, t, "en", source, None if t is None else len(t)) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns({c: F.lit(v) for c, v in more.items()})


ODD = [None, "", " \n", "one", "ÉÀ ß 漢字 x", "the " * 300, "Word-less ... !!!", prose(1, 30000), prose(2, 80), prose(2, 80)]


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_components_are_those_of_union_find(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 50), (50, 70), (7, 7), (90, 91), (91, 90)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 50, 50: 50, 70: 50, 90: 90, 91: 90}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_simhash_groups_equal_brute_force(spark):
    base = prose(3, 400).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (3, 90, 200, 399)]
    docs = table(spark, [*ODD, " ".join(base), *near])
    rows = simhash.with_simhash(docs).select("doc_id", "simhash").collect()
    label = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if ((a.simhash ^ b.simhash) & (2**64 - 1)).bit_count() <= 2:
                    label[a.doc_id] = min(label[a.doc_id], label[b.doc_id])
    groups = {r.simhash: r.component_id for r in simhash.near_copy_groups(simhash.with_simhash(docs)).collect()}
    assert {r.doc_id: groups[r.simhash] for r in rows} == label
    kept = simhash.drop_near_copies(docs.union(docs.limit(3)).withColumn("id", F.lit(1)).withColumn("simhash", F.lit("x")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))
    assert kept.columns == [*docs.columns, "id", "simhash"]


def test_decontamination_equals_brute_force(spark):
    items = [(1, prose(5, 40)), (2, "Short, Phrase here"), (3, None), (4, "..."), (10, prose(5, 12)), (None, prose(9, 12))]
    texts = [*ODD, "x " + prose(5, 25) + " y", "a short phrase, HERE and short phrase here", prose(5, 9), prose(9, 20)]
    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")
    for most in (500_000, 20):
        hits = decontaminate.with_benchmark_hits(docs, benchmark, most=most)
        got = {r.doc_id: (r.n, r.h, sorted(r.i)) for r in hits.select(
            "doc_id", F.col("benchmark_hits.n_words").alias("n"), decontaminate.hit_words(F.col("benchmark_hits")).alias("h"),
            F.col("benchmark_hits.items").alias("i")).collect()}
        for k, text in enumerate(texts):
            own, hit, found = words_of(text), set(), set()
            for item, passage in items:
                w = words_of(passage)
                n = min(10, len(w))
                windows = {tuple(w[a:a + n]) for a in range(len(w) - n + 1)} if n else set()
                for a in range(len(own) - n + 1) if n else ():
                    if tuple(own[a:a + n]) in windows:
                        hit.update(range(a, a + n))
                        found |= {str(item)} if item is not None else set()
            assert got[k] == (len(own), len(hit), sorted(found)), k
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == list(range(len(ODD))) + [len(ODD) + 2]
    cut = {r.doc_id: r.text for r in decontaminate.cut_contaminated(docs, benchmark).collect()}
    assert cut[len(ODD)] == "x  y" and cut[len(ODD) + 1] == "a  and " and cut[7] == ODD[7]


def test_licence_phrases_stand_word_for_word(spark):
    texts = [*ODD, "Under the GNU General Public License, version 3; see CC BY-NC and the MIT  license. mit license",
             "gnu general public licence apache licenses", "the gnu gnu general public license",
             next(t for t, label in licences.NOTICES.items() if label == "isc-text").replace("fee", "any fee")]
    got = {r.doc_id: r for r in licences.with_licences(table(spark, texts), column="f").select("doc_id", "f.*").collect()}
    for k, text in enumerate(texts):
        own = words_of(text)
        want = sorted((a, label) for phrase, label in licences.PHRASES.items() for a in range(len(own))
                      if own[a:a + len(phrase.split())] == phrase.split())
        assert got[k].n_words == len(own) and sorted((p.first, p.label) for p in got[k].phrases) == want, k
    assert {s.label for s in got[len(ODD)].spans} == {"gpl-3.0", "cc-by-nc"}
    assert [s.label for s in got[len(ODD) + 3].spans] == ["isc-text"]


def test_a_licence_that_repeats_itself_is_found_with_words_between_its_parts(spark):
    # Invented licence texts; the first one has the same run three times.
    again = "you may not sell this work"
    own = f"{again} in whole and {again} in parts nor shall {again} to others"
    long = " ".join(f"clause{k % 40} item{k}" for k in range(1500))
    texts = [own, own.replace(" in ", " even in "), own.replace("nor shall", "nor ever shall"), again, f"{again} x {again}",
             f"{own} and then {'other words ' * 10}{own}", long.replace("item700", "another"), long[:len(long) // 2], None]
    got = [[(s.label, s.first, s.last) for s in r.spans] for r in licences.with_licences(
        table(spark, texts), notices={own: "own", long: "long"}, column="f").orderBy("doc_id").select("f.spans").collect()]
    n = len(own.split())
    assert got[0] == [("own", 0, n - 1)] and got[2] == [("own", 0, n)]
    assert [s[0] for s in got[1]] == ["own"]
    assert got[3] == got[4] == got[7] == got[8] == []
    assert got[5] == [("own", 0, n - 1), ("own", n + 22, 2 * n + 21)] and got[6] == [("long", 0, 2999)]


def test_shards_keep_all_rows_within_the_limit(spark):
    docs = table(spark, [*ODD, *(prose(k, 50 + k) for k in range(300))], shard="old")
    same = spark.createDataFrame([(5, "copy " * 100, "en", "s", 500)] * 200, SCHEMA).withColumn("shard", F.lit("old"))
    for rows in (docs, docs.union(same), docs.limit(0)):
        got = sharding.with_shards(rows, max_bytes=20_000).collect()
        sizes, names = {}, {r.shard for r in got}
        for r in got:
            sizes.setdefault(r.shard, []).append(len((r.text or "").encode()))
        assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in rows.collect())
        for r in got:
            assert r.shard_bytes == sum(sizes[r.shard]) and (sum(sizes[r.shard]) <= 20_000 or len(sizes[r.shard]) == 1)
        assert not any(a != b and b.startswith(a) and "-" not in b for a in names for b in names)


def test_mixture_repeats_small_sources_and_keeps_all(spark):
    docs = (table(spark, [prose(k, 100) for k in range(160)], "big").union(table(spark, [prose(k + 500, 100) for k in range(20)], "small"))
            .union(table(spark, ODD[:3], None)))
    got = mixing.mix_sources(docs, max_epochs=4, block_tokens=1000).select("doc.source", "doc.text", "epoch", "due").collect()
    count = {s: sum(r.source == s for r in got) for s in ("big", "small", None)}
    assert count["big"] == 160 and 77 <= count["small"] <= 80 and count[None] == 3
    assert all(0 <= r.due < 1 for r in got)
    sources = spark.createDataFrame([("a", 800), ("b", 150), ("c", 50)], "source string, tokens bigint")
    weights = [r.weight for r in mixing.source_epochs(sources, entropy=0.9).collect()]
    import math
    assert abs(-sum(w * math.log(w) for w in weights) - 0.9) < 1e-4 and abs(sum(weights) - 1) < 1e-9
    less = mixing.mix_sources(docs, budget=5000, block_tokens=1000)
    assert 4000 <= less.agg(F.sum("n_tokens")).first()[0] <= 5000
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_come_in_the_order_of_the_mixture(spark):
    docs = table(spark, [prose(k, 30) for k in range(200)]).withColumn("source", F.when(F.col("doc_id") < 40, "small").otherwise("large"))
    mixture = sorted(mixing.mix_sources(docs, max_epochs=2).select("doc.doc_id", "due", "turn").collect(), key=lambda r: (r.due, r.turn))
    assert [r.doc_id for r in corpus_pipeline.mixed_sources(spark, docs, "").collect()] == [r.doc_id for r in mixture]


def test_order_minhash_sees_order_repeats_and_edits(spark):
    w = prose(4, 500).split()
    pairs = [(None, ""), ("", "a"), ("a b", "a b"), (" ".join(w), " ".join(w[250:] + w[:250])), (" ".join(w), " ".join(sorted(w))),
             (" ".join(w), " ".join(w[:100] + ["edit"] + w[101:])), ("x y " * 50, "x y " * 5)]
    got = [r[0] for r in spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "k int, a string, b string").orderBy("k").select(
        order_minhash.likeness(order_minhash.signature(F.col("a")), order_minhash.signature(F.col("b")))).collect()]
    assert got[:3] == [1, 0, 1] and 0.1 < got[3] < 0.9 and got[4] < 0.1 and 0.8 < got[5] < 1 and got[6] < 1


def test_occurrences_are_numbered(spark):
    text = "a b a b a c"
    runs = spark.createDataFrame([(text,)], "t string").select(order_minhash.numbered_runs(F.col("t"), 1)).first()[0]
    places = sorted(r & order_minhash.PLACE for r in runs)
    assert places == list(range(6)) and len({r >> order_minhash.PLACE_BITS for r in runs}) == 6 and runs == sorted(runs)


def test_repeated_passages_are_found_and_others_left_alone(spark):
    passage = prose(77, 60)
    edited = " ".join("edit" if k == 30 else w for k, w in enumerate(passage.split()))
    texts = [*ODD[:7], prose(10, 300) + " " + passage + " " + prose(11, 50), passage + " " + prose(12, 200), prose(13, 90) + " " + edited,
             prose(14, 500), " ".join(passage.split()[:30]) + " " + prose(15, 100)]
    got = passages.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in got} == {7, 8, 9}
    assert any((r.doc_id, r.first_word, r.last_word) == (7, 300, 359) for r in got)
    assert passages.repeated_passages(table(spark, [])).count() == 0


def test_a_passage_around_a_common_line_is_found(spark):
    def some(name, n):
        return " ".join(f"{name}x{j}" for j in range(n))

    texts = []
    for k in range(60):  # the third and fourth document also share five words on either side of the line
        for d in range(6):
            near = f"both{k}" if d in (2, 3) else f"own{k}d{d}"
            texts.append(" ".join([some(f"a{k}d{d}", 60), some(near + "l", 5), some(f"line{k}", 40), some(near + "r", 5), some(f"b{k}d{d}", 60)]))
    got = {(r.doc_id, r.other_id) for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert got == {pair for k in range(2, 360, 6) for pair in ((k, k + 1), (k + 1, k))}


def test_passages_with_inserted_and_deleted_words_are_found(spark):
    texts = []
    for k in range(200):
        passage = [f"p{k}x{j}" for j in range(51)]
        at = 15 + k % 20
        edited = passage[:at] + (["more"] if k % 2 else []) + passage[at + 1 - k % 2:]
        texts += [" ".join([f"{side}{k}x{j}" for j in range(60)] + part + [f"{side}{k}y{j}" for j in range(60)])
                  for side, part in (("a", passage), ("b", edited))]
    found = {r.doc_id // 2 for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert len(found) >= 196


def test_pairs_are_spread_over_the_documents_that_are_not_ends(spark):
    keys = spark.range(50).selectExpr("id as doc_id", "0L as a", "49L as b")
    pairs = passages.pairs_with_ends(keys).collect()
    assert {(r.a, r.b) for r in pairs} == {(0, k) for k in range(1, 50)} | {(k, 49) for k in range(49)}
    assert all([r.doc_id for r in pairs].count(k) <= 2 for k in range(50))


def test_shingles_of_repeated_texts_are_those_of_each_text():
    texts = pa.array([*ODD, *ODD[::-1]], pa.string())
    got = [s.tolist() for s in passages.shingles_of(texts)]
    assert got == [s.tolist() for k in range(len(texts)) for s in passages.shingles_of(texts[k:k + 1])]
    assert [len(s) for s in got[:8]] == [0, 0, 0, 0, 0, 296, 0, 29996]


def test_a_passage_is_found_in_changed_surroundings():
    import numpy as np
    text = np.arange(400, dtype=np.uint64)
    other = np.concatenate([text[:150:3], text[150:200], text[200:400:3]])
    (span,) = passages.shared_spans(text, other, 46, 0.8)
    assert 130 < span["first_word"] <= 150 and 203 <= span["last_word"] < 225 and span["similarity"] >= 0.8
    assert passages.shared_spans(text, text[::3], 46, 0.8) == []


def test_cross_entropy_prefers_the_target(spark):
    good, other = [prose(k % 5, 100) for k in range(40)], [prose(1000 + k % 5, 100) for k in range(40)]
    docs = table(spark, [*good, *other, *ODD])
    models = language_model.fit_models(docs, docs.where("doc_id < 20").select("doc_id"))
    got = {r.doc_id: r for r in language_model.with_cross_entropy(docs, models).select("doc_id", "losses.*").collect()}
    gap = [got[k].target_loss - got[k].background_loss for k in range(80)]
    assert max(gap[20:40]) < min(gap[40:80]) and got[80].n_words == 0 and got[80].target_loss == 0
    assert sum(got[k].n_words for k in got) == models.total == sum(len(words_of(t)) for t in [*good, *other, *ODD])


@pytest.mark.parametrize("module, fit, add, label", [(toxicity, "fit_toxicity", "with_toxicity", "toxic"),
                                                     (quality, "fit_quality", "with_quality", "quality")])
def test_classifiers_tell_held_out_rows(spark, module, fit, add, label):
    # Made-up marker words stand for the two classes.
    docs = table(spark, [prose(k, 60) + (" foul nasty" if k % 3 == 0 else " fine") for k in range(300)])
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias(label))
    model = getattr(module, fit)(docs, labels.where("doc_id < 200"))
    got = {r.doc_id: r.score for r in getattr(module, add)(docs, model, "score").collect()}
    assert min(got[k] for k in range(200, 300) if k % 3 == 0) > max(got[k] for k in range(200, 300) if k % 3)
    odd = getattr(module, add)(table(spark, ODD), getattr(module, fit)(docs.limit(0), labels), "text_score").collect()
    assert len(odd) == len(ODD) and all(0 <= r.text_score <= 1 for r in odd)


def test_term_pairs_count_together():
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(3)
    first, second = rng.random(3000) < 0.5, rng.random(3000) < 0.5
    texts = pa.array([("aa " if a else "") + ("bb " if b else "") + f"n{k % 7}" for k, (a, b) in enumerate(zip(first, second, strict=True))])
    machine = toxicity.fit(texts, (first & second).astype(int), toxic_weight=1)
    score = toxicity.margins(machine, pa.array(["aa n1", "bb n1", "aa bb n1", "n1"]))
    assert score[2] > 0 > max(score[0], score[1], score[3])
    assert np.abs(machine.vector).max() > 0.05


def test_pairs_tell_what_their_terms_do_not():
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(3)
    first, second = rng.random(3000) < 0.5, rng.random(3000) < 0.5
    texts = pa.array([("aa " if a else "") + ("bb " if b else "") + f"n{k % 7}" for k, (a, b) in enumerate(zip(first, second, strict=True))])
    machine = toxicity.fit(texts, (first == second).astype(int))
    both, neither, *one = toxicity.margins(machine, pa.array(["aa bb n1", "n1", "aa n1", "bb n1"]))
    assert min(both, neither) > 0 > max(one)


@pytest.mark.parametrize("n", [200, 600])
def test_texts_that_say_nothing_are_kept_where_half_of_the_labels_are_toxic(spark, n):
    docs = table(spark, [prose(k, 60) for k in range(2 * n)])
    labels = spark.range(n).select(F.col("id").alias("doc_id"), F.pmod(F.xxhash64("id"), F.lit(2)).cast("int").alias("toxic"))
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert len([k for k in kept if k >= n]) > 0.9 * n


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    texts = [prose(k + 20, 120) for k in range(60)] + [prose(20, 120), prose(3, 50) + " " + prose(500, 15)] + ODD[:3]
    docs = table(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(500, 15))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*docs.columns, "shard", "shard_bytes"]
    assert {r.doc_id for r in got.collect()} == {*range(60), 62}
