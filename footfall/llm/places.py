"""Number the rows of groups in order, without a whole group ever meeting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.store import materialize


def numbered(rows: DataFrame, within: str, order: list[str], name: str = "ranges") -> DataFrame:
    """Add ``place`` (from 0) of each row among those of equal ``within``, and their number ``n``.

    Rows are cut into ranges of (within, *order), ascending, and numbered inside their range after the
    number of rows in earlier ranges. ``within`` must not be null; rows that agree in all of these columns
    take successive places in any order.
    """
    ranged = materialize(rows.repartitionByRange(within, *order).withColumn("range", F.spark_partition_id()), rows.sparkSession, name)
    group = Window.partitionBy(within)
    counts = ranged.groupBy("range", within).agg(F.count("*").alias("rows"))
    before = counts.select("range", within, F.sum("rows").over(group).alias("n"), (F.sum("rows").over(
        group.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")).alias("before"))
    in_range = F.row_number().over(Window.partitionBy("range", within).orderBy(*order))
    return (ranged.join(before, ["range", within]).withColumn("place", F.col("before") + in_range - 1)
            .drop("range", "before"))
