"""The wide demand features look back only, and gap filling learns from training rows only."""

import numpy as np
from pyspark.sql import functions as F
from footfall.operators.roles import FEATURE, OUTCOME, columns_of, with_role
from footfall.plans import demand_features, tickets


def test_roles_survive_files_and_unnamed_columns_are_no_features(spark, tmp_path):
    df = with_role(with_role(spark.range(3).selectExpr("id", "id a", "id b", "id c"), FEATURE, ["a"], "lag"), OUTCOME, ["b"])
    df.write.parquet(str(tmp_path / "t"))
    again = spark.read.parquet(str(tmp_path / "t")).join(spark.range(3), "id").where("a > 0")
    assert columns_of(again) == {"a": "lag"} and columns_of(again, OUTCOME) == {"b": None}


def series(spark, values):
    rows = [("s", k, v, v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "name string, k int, x double, lag double").select(
        "name", F.date_add(F.lit("2024-01-01").cast("date"), F.col("k")).alias("day"), "x", "lag", "k")


def test_correlations_equal_numpy(spark):
    rng = np.random.default_rng(1)
    y, x = rng.normal(size=60), rng.normal(size=(60, 3))
    x[:, 0] += y
    x[:, 2] = 5
    rows = [("t", None if k % 7 == 0 else float(y[k]), *(None if (k + j) % 5 == 0 else float(x[k, j]) for j in range(3))) for k in range(60)]
    table = with_role(spark.createDataFrame(rows, "target string, actual double, a double, b double, same double"), FEATURE, ["a", "b", "same"])
    got = {r.feature: r.correlation for r in demand_features.correlations(table).collect()}
    assert set(got) == {"a", "b"}
    for j, name in enumerate("ab"):
        both = [k for k in range(60) if k % 7 and (k + j) % 5]
        assert abs(got[name] - np.corrcoef(x[both, j], y[both])[0, 1]) < 1e-12


def test_feature_queries_cover_every_target(spark, sf001, monkeypatch):
    table = demand_features.demand_features(spark, sf001)
    monkeypatch.setattr(demand_features, "demand_features", lambda *_: table)  # both queries start from it
    rows = demand_features.top_correlations(spark, sf001, n=5).collect()
    assert len({r.segment for r in rows}) == 7 and max(abs(r.correlation) for r in rows) <= 1 + 1e-9
    assert all((r.correlation >= 0) == (r.direction == "positive") for r in rows)
    matrix = demand_features.demand_feature_matrix(spark, sf001)
    counts = matrix.agg(F.count("*").alias("n"), *(F.count(c).alias(c) for c in columns_of(table))).first()
    assert set(counts) == {7 * tickets.entrance(spark, sf001).count()}
