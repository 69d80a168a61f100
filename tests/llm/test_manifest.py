"""The Merkle manifest and its proofs, against plain Python trees."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from footfall.llm import manifest

SCHEMA = "doc_id bigint, source string, text string, tree int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each node's siblings before and after it, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, proof in enumerate(proofs):
            first = at[k] // 16 * 16
            proof.append(("".join(nodes[first:at[k]]), "".join(nodes[at[k] + 1:first + 16])))
            at[k] //= 16
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], proofs


def proved(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return manifest.manifest(docs.withColumn("digest", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))))


def test_proofs_equal_those_of_plain_trees(spark):
    # One source with more rows than a stored subtree, single rows, a null source, null ids and repeated rows.
    rows = [(k * 7 % 4999, "hot", f"text {k}", 1) for k in range(4999)] + [(k, f"s{k:02}", None, 1) for k in range(20)]
    rows += [(1, None, "é漢", 1), (None, None, "", 1), (5, "twice", "a", 1), (5, "twice", "a", 1), (6, "twice", "b", 1)]
    by_source = {}
    for doc_id, source, text, _ in rows:
        by_source.setdefault(source, []).append((doc_id is not None, doc_id, digest(value(doc_id) + value(source) + value(text))))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([d for *_, d in sorted(by_source[s], key=lambda r: (r[0], r[1] or 0, r[2]))]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    want = sorted((d, trees[s][0], root, own + up) for s, up in zip(order, above, strict=True) for (*_, d), own in zip(
        sorted(by_source[s], key=lambda r: (r[0], r[1] or 0, r[2])), trees[s][1], strict=True))
    got = proved(spark, rows).withColumn("folded", manifest.folded(F.col("digest"), F.col("proof"))).collect()
    assert sorted((r.digest, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got) == want
    assert {r.folded for r in got} == {root} and len({r.tree for r in got}) == 1


def test_changed_rows_lead_to_another_root(spark):
    rows = proved(spark, [(k, "s", f"text {k}", 1) for k in range(40)])
    changed = F.when(F.col("doc_id") == 3, F.sha2(F.lit("other"), 256)).otherwise(F.col("digest"))
    bad = rows.where(manifest.folded(changed, F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in bad] == [3]


def test_a_single_row_and_no_rows(spark):
    (row,) = proved(spark, [(1, "s", "x", 1)]).collect()
    assert row.digest == row.subroot == row.root and row.proof == []
    assert proved(spark, []).count() == 0
