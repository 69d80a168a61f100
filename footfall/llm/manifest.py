"""A Merkle manifest of a dataset: one digest that vouches for every row, and proofs for single rows.

Every source is a tree over its rows' digests, and the sources' roots form one more tree. Sixteen
successive nodes make the node above them. Only every third level is stored: a subtree of 4,096 nodes is
built from its lowest level in one pass. A proof needs the levels between; they are computed again from
the stored nodes below them, give the siblings of each row and are not kept.

A row is placed in its source by its ordinal, so that a source that holds much of the data is spread
over many tasks. Null sources form one source, the first. Rows without an id come first in their source,
and repeated rows each have a place. An empty table has no rows and no root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.places import numbered
from footfall.operators.store import materialize

#: Nodes that are hashed together, as a power of two.
FAN_BITS = 4
#: Levels from one stored level to the next.
STEP = 3


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and the value; "-" for null."""
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _levels(nodes: Column) -> Column:
    """How often ``nodes`` nodes are gathered until one is left."""
    levels = F.lit(0)
    for k in range(16):
        levels = levels + F.when(nodes > (1 << FAN_BITS * k), 1).otherwise(0)
    return levels


def _subtrees(nodes: DataFrame, base: int, carried: Column) -> DataFrame:
    """(tree, n, place, digest, below): one row per subtree of ``STEP`` levels over the nodes of level ``base``.

    ``below`` nests the levels: each node with its digest, and at the bottom what ``carried`` holds.
    """
    subtree = F.shiftright("place", FAN_BITS * STEP).alias("subtree")
    rows = nodes.select("tree", "n", subtree, "place", "digest", carried.alias("below")).repartition("tree", "subtree")
    for level in range(base, base + STEP):
        run = F.sort_array(F.collect_list(F.struct("place", "digest", "below")))
        above = F.when(_levels(F.col("n")) > level, F.sha2(F.array_join("below.digest", ""), 256)).otherwise(F.col("below.digest")[0])
        # Grouped by the subtree as well, so that all levels use one exchange.
        rows = (rows.groupBy("tree", "n", "subtree", F.shiftright("place", FAN_BITS).alias("place")).agg(run.alias("below"))
                .select("tree", "n", "subtree", "place", above.alias("digest"), "below"))
    return rows.drop("subtree")


@dataclass
class Forest:
    """Trees over numbered nodes. ``stored`` has levels 0, STEP, 2 STEP ...; ``roots`` is (tree, digest)."""

    stored: list[DataFrame]
    roots: DataFrame


def build_trees(nodes: DataFrame) -> Forest:
    """Build all trees over ``nodes`` (tree, n, place, digest, row) at once; ``row`` may hold anything that can be sorted."""
    spark = nodes.sparkSession
    stored = [nodes]
    while (stored[-1].agg(F.max("place")).first()[0] or 0) > 0:
        subtrees = _subtrees(stored[-1], STEP * (len(stored) - 1), F.lit(None).cast("string"))
        stored.append(materialize(subtrees.drop("below"), spark, "tree-level"))
    return Forest(stored, stored[-1].select("tree", "digest"))


def with_siblings(forest: Forest, above: DataFrame | None = None) -> DataFrame:
    """The lowest nodes with their tree's ``root`` and ``proof``: siblings before and after them, level by level.

    Their further columns are returned as ``row``. ``above`` (tree, proof) continues the proofs beyond each root.
    """
    none = F.array().cast("array<struct<before:string,after:string>>")
    proofs = forest.stored[-1].select("tree", "place", F.col("digest").alias("root"))
    proofs = proofs.withColumn("proof", none) if above is None else proofs.join(above, "tree")
    if len(forest.stored) == 1:
        return forest.stored[0].join(proofs, ["tree", "place"])
    for stage in range(len(forest.stored) - 2, -1, -1):
        carried = F.lit(None).cast("string") if stage else F.col("row")
        rows = _subtrees(forest.stored[stage], STEP * stage, carried).join(proofs, ["tree", "place"])
        for level in range(STEP * (stage + 1) - 1, STEP * stage - 1, -1):
            rows = rows.select("tree", "n", "root", "proof", F.posexplode("below").alias("at", "node"), "below")
            digests = F.col("below.digest")
            siblings = F.struct(F.array_join(F.slice(digests, F.lit(1), F.col("at")), "").alias("before"),
                                F.array_join(F.slice(digests, F.col("at") + 2, F.size("below")), "").alias("after"))
            proof = F.when(_levels(F.col("n")) > level, F.concat(F.array(siblings), "proof")).otherwise(F.col("proof"))
            rows = rows.select("tree", "n", "root", proof.alias("proof"), "node.*")
        proofs = rows.select("tree", "place", "root", "proof", *(() if stage else ("digest", F.col("below").alias("row"))))
    return proofs


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its siblings lead to; another row's digest leads to another root."""
    return F.aggregate(proof, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All siblings of a proof in a row, from the lowest level up and from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def manifest(rows: DataFrame) -> DataFrame:
    """Every row of ``rows`` (source, doc_id, digest and any further columns) with its proof.

    Adds ``subroot`` (of its source), ``root`` and ``proof``. ``folded(digest, proof)`` is the root.
    """
    spark = rows.sparkSession
    # Null sources come first, and the key is never null.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    columns = [c for c in rows.columns if c != "digest"]
    leaves = materialize(numbered(rows.select(key.alias("tree"), "doc_id", "digest", F.struct(*columns).alias("row")),
                                  "tree", ["doc_id", "digest"], "row-digests")
                         .select("tree", "n", "place", "digest", "row"), spark, "tree-leaves")
    sources = build_trees(leaves)
    subroots = numbered(sources.roots.select(F.lit("all").alias("within"), "tree", "digest"), "within", ["tree"], "source-roots")
    top = build_trees(materialize(subroots.select(F.col("within").alias("tree"), "n", "place", "digest", F.col("tree").alias("row")),
                                  spark, "source-leaves"))
    above = materialize(with_siblings(top).select(F.col("row").alias("tree"), "root", "proof"), spark, "source-proofs")
    root = above.select("root").first()  # the same in all rows
    return with_siblings(sources, above.drop("root")).select(
        "row.*", "digest", F.col("root").alias("subroot"), F.lit(root and root[0]).cast("string").alias("root"), "proof")
