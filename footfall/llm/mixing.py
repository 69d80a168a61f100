"""Mix sources of documents to target weights by temperature.

Raising the sources' token shares to an exponent below one evens them out. The exponent is bisected so
that the mixture meets a target entropy or a limit on how often the smallest source is repeated. Each
source is then read in blocks: every epoch takes its blocks in another order, and the last epoch stops
when the source's budget of tokens is used up.

Tokens are runs of characters without white space. Null texts and empty texts have none; a source
without tokens is read once. Rows with a null source form a source of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.store import materialize
from footfall.sources.raw import read_raw

BLOCK_TOKENS = 1_000_000
MAX_EPOCHS = 2.0


def source_epochs(sources: DataFrame, max_epochs: float = MAX_EPOCHS, entropy: float | None = None,
                  budget: float | None = None) -> DataFrame:
    """(source, tokens, weight, epochs) for ``sources`` (source, tokens).

    With ``entropy`` (in nats) the weights meet it, else no source is repeated more than ``max_epochs``
    times. Without a ``budget`` of tokens, the mixture is as short as it can be with every document in it.
    """
    full = sources.where("tokens > 0")

    def measured(exponent: float):
        w = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
        return full.agg(F.sum(w), F.max(w / F.col("tokens")), F.min(w / F.col("tokens")), F.sum(w * F.log(w))).first()

    def too_even(exponent: float) -> bool:
        total, most, least, spread = measured(exponent)
        if total is None:
            return False
        if entropy is not None:
            return math.log(total) - spread / total > entropy
        return most * (budget / total if budget else 1 / least) > max_epochs

    low, high = 0.0, 1.0
    if too_even(low):
        for _ in range(30):
            middle = (low + high) / 2
            low, high = (middle, high) if too_even(middle) else (low, middle)
        low = high
    total, _, least, _ = measured(low)
    w = F.pow(F.col("tokens").cast("double"), F.lit(low)) / F.lit(total or 1.0)
    tokens = budget or (total / least if total else 0.0)
    return (sources.withColumn("weight", F.when(F.col("tokens") > 0, w).otherwise(0.0))
            .withColumn("epochs", F.when(F.col("tokens") > 0, F.round(F.col("weight") * tokens / F.col("tokens"), 6))
                        .otherwise(1.0)))


def mix_sources(docs: DataFrame, max_epochs: float = MAX_EPOCHS, entropy: float | None = None,
                budget: float | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every reading of every document: ``doc`` (all its columns), ``n_tokens``, ``epoch``, ``block``, ``due``, ``turn``.

    Sorted by ``due`` (0 to 1) and ``turn``, the rows are the mixture: blocks of all sources alternate in
    proportion to their weights. A source's blocks come from a hash of the rows, so a source that holds
    much of the corpus is spread over many tasks.
    """
    spark = docs.sparkSession
    h = F.xxhash64(*(F.col(f"`{c}`").cast("string") for c in docs.columns))
    tokens = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+")), F.lit(0)).cast("bigint")
    keys = [F.col("source").cast("string").alias("source"), h.alias("h"), tokens.alias("n_tokens")]
    counted = materialize(docs.select(*keys), spark, "token-counts")
    sources = materialize(counted.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), spark, "source-tokens")
    plan = (source_epochs(sources, max_epochs, entropy, budget)
            .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("tokens") / block_tokens)))
            .withColumnRenamed("source", "of"))
    plan = materialize(plan, spark, "source-plan")
    block = F.pmod(F.col("h"), F.col("blocks")).alias("block")
    sizes = (counted.join(plan.select("of", "blocks"), F.col("source").eqNullSafe(F.col("of")))
             .groupBy("of", block).agg(F.sum("n_tokens").alias("size")))
    epochs = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil("epochs").cast("int")))).alias("epoch")
    in_turn = Window.partitionBy("of", "epoch").orderBy(F.xxhash64("of", "epoch", "block"), "block")
    turns = (sizes.join(plan.withColumnRenamed("of", "name"), F.col("of").eqNullSafe(F.col("name")))
             .select("of", "block", "size", "tokens", "blocks", "epochs", epochs)
             .withColumn("before", F.sum("size").over(in_turn) - F.col("size"))
             .withColumn("left", F.when(F.col("epoch") <= F.col("epochs"), F.col("size"))
                         .otherwise((F.col("epochs") - F.col("epoch") + 1) * F.col("tokens") - F.col("before")))
             .withColumn("due", (F.col("epoch") - 1 + F.col("before") / F.greatest(F.lit(1), "tokens")) / F.col("epochs"))
             .where("epoch <= epochs or left > 0"))
    turns = materialize(turns.select("of", "block", "epoch", "due", "left", (F.col("left") < F.col("size")).alias("cut"),
                                     "blocks"), spark, "block-turns")
    readings = turns.groupBy("of", "block", "blocks").agg(F.collect_list(F.struct("epoch", "due", "left", "cut")).alias("readings"))
    rows = docs.select(F.struct("*").alias("doc"), *keys)
    rows = (rows.join(plan.select("of", F.col("blocks").alias("n")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("at", F.pmod("h", "n")))
    placed = (rows.join(readings, F.col("source").eqNullSafe(F.col("of")) & (F.col("at") == F.col("block")))
              .select("doc", "source", "h", "n_tokens", "block", F.explode("readings").alias("r"))
              .select("doc", "source", "h", "n_tokens", "block", "r.*")
              .withColumn("turn", F.xxhash64("h", "epoch")))
    upto = F.sum("n_tokens").over(Window.partitionBy("source", "block", "epoch").orderBy("turn", "h")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    cut = placed.where("cut").withColumn("upto", upto).where("upto <= left").drop("upto")
    return placed.where("not cut").union(cut).select("doc", "n_tokens", "epoch", "block", "due", "turn")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of all documents, one row for each reading, without the texts."""
    return mix_sources(read_raw(spark, root, "documents")).select(
        "doc.doc_id", "doc.source", "n_tokens", "epoch", "block", "due", "turn")
