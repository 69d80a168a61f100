"""Splits with equal shares of every class, and tables that are written in order."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from footfall.operators.splits import split_by_class
from footfall.operators.store import write_sorted
from footfall.session import table_path


def test_every_class_is_split_in_the_same_proportion(spark):
    classes = F.when(F.col("id") % 10 < 7, "most").when(F.col("id") % 10 == 7, None).when(F.col("id") == 8, "single").otherwise("few")
    rows = spark.range(20_000).select("id", classes.alias("kind"), F.lit("old").alias("split"), F.lit(1).alias("class"))
    got = split_by_class(rows, "kind", ["id"])
    assert got.columns == ["id", "kind", "class", "split"] and got.count() == 20_000
    shares = {r.kind: (r.n, r.test) for r in got.groupBy("kind").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("test")).collect()}
    assert shares == {"most": (14_000, 2800), None: (2000, 400), "few": (3999, 800), "single": (1, 0)}
    again = split_by_class(rows.orderBy(F.desc("id")).repartition(3), "kind", ["id"])
    assert again.exceptAll(got).isEmpty()
    assert not split_by_class(rows, "kind", ["id"], seed=7).exceptAll(got).isEmpty()
    assert split_by_class(rows.limit(0), "kind", ["id"]).count() == 0


def test_files_in_name_order_are_sorted(spark):
    # One day holds half of all rows.
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, 5).when(F.col("id") != 1, F.col("id") % 97).alias("day"), "id")
    assert write_sorted(rows, spark, "sorted_rows", ["day"], rows_per_file=300).exceptAll(rows).isEmpty()
    files = sorted(glob.glob(f"{table_path(spark, 'sorted_rows').removeprefix('file:')}/*.parquet"))
    tables = [pq.read_table(f) for f in files]
    days = [d for t in tables for d in t["day"].to_pylist()]
    assert days == sorted(days, key=lambda d: (d is None, d or 0)) and len(days) == 4000
    assert len(files) > 10 and max(t.num_rows for t in tables) <= 300
