"""Training and test rows with the same share of every class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_by_class(rows: DataFrame, label: str, keys: list[str], test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: in each class, the rows with the smallest seeded hashes of their ``keys`` are 'test', the rest 'train'.

    Of a class with n rows, ``test_share`` x n rows, rounded, are for testing. The split depends on the
    keys alone, not on the order of rows. Rows with equal keys go to the same side, and null labels form
    a class of their own. A column named ``split`` is replaced.

    Hashes are first counted by their leading digits, which tells where each class is cut to within
    1/4096 of its rows; only those are ranked, so that a class may hold most of a large table.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *(F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys))
    place = F.md5(text.cast("binary"))
    marked = rows.select(F.col(label).alias("class"), place.alias("place")).withColumn("lead", F.substring("place", 1, 3))
    in_order = Window.partitionBy("class").orderBy("lead")  # 4096 rows a class at most
    counts = (marked.groupBy("class", "lead").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(in_order) - F.col("n"))
              .withColumn("wanted", F.floor(F.sum("n").over(Window.partitionBy("class")) * F.lit(test_share) + 0.5)))
    cut = (counts.where((F.col("before") < F.col("wanted")) & (F.col("wanted") <= F.col("before") + F.col("n")))
           .select(F.col("class").alias("of"), F.col("lead").alias("at"), (F.col("wanted") - F.col("before")).alias("rest")))
    last = (marked.join(cut, F.col("class").eqNullSafe(F.col("of")) & (F.col("lead") == F.col("at")))
            .withColumn("rank", F.row_number().over(Window.partitionBy("class", "lead").orderBy("place")))
            .where("rank = rest").select("of", F.col("place").alias("upto")))
    plain = rows.drop("split")
    return (plain.select(F.struct("*").alias("row"), F.col(label).alias("class"), place.alias("place"))
            .join(last, F.col("class").eqNullSafe(F.col("of")), "left")
            .select("row.*", F.when(F.col("place") <= F.col("upto"), "test").otherwise("train").alias("split")))
