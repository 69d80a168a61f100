"""Versioned tables across separate runs and interrupted writes; readers of odd files; strict numbers."""

import os

import pytest
from pyspark.sql import functions as F

from footfall.functions.parse import parse_count
from footfall.operators.encode import apply_levels, fit_levels
from footfall.operators.store import VersionedTable, update_partitions


def test_a_version_appears_only_with_its_tag(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    VersionedTable(spark, path).write(spark.range(1), tag="first")

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            VersionedTable(spark, path).write(spark.range(5), tag="second")
    table = VersionedTable(spark, path)
    assert (table.current_tag(), table.read().count()) == ("first", 1)
    os.makedirs(f"{path}/uncommitted", exist_ok=True)
    open(f"{path}/uncommitted/9-x", "w").close()
    assert table.current_tag() == "first"
    table.write(spark.range(3), tag="third")
    assert (table.current_tag(), table.read().count()) == ("third", 3)


def test_separate_runs_keep_six_readable_versions(spark, tmp_path):
    for n in range(9):
        VersionedTable(spark, str(tmp_path / "t"), keep=6).write(spark.range(n))
    table = VersionedTable(spark, str(tmp_path / "t"), keep=6)
    assert len(table.versions()) == 6 and table.read().count() == 8
    with pytest.raises(FileNotFoundError):
        table.read(1)


def test_only_numbers_are_read_as_numbers(spark):
    cells = {"12": 12, " 7.0 ": 7, "-3.5": -3.5, "1e2": 100, "12d": None, "7f": None, "NaN": None, "Infinity": None, "": None, ".": None}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r.c: r.v for r in df.select("c", parse_count("c").alias("v")).collect()} == cells


def test_an_update_rewrites_only_changed_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(90).selectExpr("id", "id * 1.5 AS x", "id div 30 AS part")
    files = lambda part: set((tmp_path / "t" / f"part={part}").glob("*.parquet"))
    assert update_partitions(rows, path, "part").count() == 90
    before = {k: files(k) for k in range(3)}
    changed = rows.withColumn("x", F.when(F.col("id") == 40, F.lit(None)).otherwise(F.col("x")))
    for _ in range(2):  # the second time nothing is left to do
        assert sorted(update_partitions(changed, path, "part").collect()) == sorted(changed.collect())
        assert files(0) == before[0] and files(2) == before[2] and files(1) != before[1]
    assert update_partitions(rows.where("part = 2"), path, "part").count() == 30


def test_saved_levels_code_later_rows(spark, tmp_path):
    train = spark.createDataFrame([(" Open", "b"), ("closed", None), ("OPEN ", "")], "a string, b string")
    fit_levels(train, ["a", "b"]).write.parquet(str(tmp_path / "levels"))
    levels = spark.read.parquet(str(tmp_path / "levels"))
    later = spark.createDataFrame([(1, "open", "B "), (2, "new", "zz"), (3, "  ", None), (4, "Closed", "b")], "k int, a string, b string")
    got = apply_levels(later, levels, ["a", "b"])
    assert got.columns == ["k", "a", "b", "a_code", "b_code"]
    assert sorted((r.k, r.a_code, r.b_code) for r in got.collect()) == [(1, 1, 0), (2, 2, 1), (3, -1, -1), (4, 0, 0)]
