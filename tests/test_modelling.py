"""Modelling-table and staffing-feature jobs against DuckDB statements, and the disruption fit against numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.regression import fit_ols
from footfall.plans import modelling as P
from footfall.plans import modelling_sql as S
from tests.oracle import assert_same

CASES = [
    ("region_hotel_pivot", ["obs_date"]),
    ("merge_sources_on_spine", ["venue_id", "cal_date"]),
    ("impute_open_days", ["venue_id", "cal_date"]),
    ("staffing_rolling_flag_share", ["venue_id", "plan_date"]),
    ("standardize_features", ["venue_id", "plan_date"]),
    ("anova_feature_scores", ["venue_id", "feature"]),
    ("staffing_history_recent", ["request_id"]),
    ("staffing_history_cohort", ["request_id"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, key):
    root = request.getfixturevalue(which)
    df = getattr(P, name)(spark, root)
    assert_same(df, getattr(S, name.upper() + "_SQL"), root, key, tol=1e-6)


def test_ols_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in (1, 2):
        x1 = rng.normal(size=40)
        x2 = rng.normal(size=40)
        y = 3 + 2 * x1 - x2 + rng.normal(scale=0.1, size=40)
        rows += [(g, float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)]
    # A group whose second predictor copies the first: the minimum-norm solution splits the weight.
    x = rng.normal(size=30)
    rows += [(3, float(a), float(a), float(1 + 4 * a)) for a in x]
    rows += [(3, None, 1.0, 5.0), (1, 1.0, None, 2.0)]  # rows with a missing predictor are left out
    df = spark.createDataFrame(rows, "g int, x1 double, x2 double, y double")
    got = {r["g"]: r for r in fit_ols(df, ["g"], ["x1", "x2"], "y").collect()}
    for g in (1, 2, 3):
        pts = [r for r in rows if r[0] == g and None not in r]
        X = np.array([[1.0, r[1], r[2]] for r in pts])
        yv = np.array([r[3] for r in pts])
        beta = np.linalg.lstsq(X, yv, rcond=None)[0]
        est = [got[g]["coef_intercept"], got[g]["coef_x1"], got[g]["coef_x2"]]
        assert np.allclose(est, beta, atol=1e-6), (g, est, beta)


def test_disruption_imputation_fills_only_missing(spark, sf001):
    out = P.regression_impute_disruptions(spark, sf001)
    merged = P.merge_sources_on_spine(spark, sf001).select("venue_id", "cal_date",
                                                           F.col("disruption_minutes").alias("orig"))
    j = out.join(merged, ["venue_id", "cal_date"])
    assert j.where(F.col("orig").isNotNull() & (F.col("orig") != F.col("disruption_minutes"))).count() == 0
    assert j.where(F.col("disruption_minutes") < 0).count() == 0
    assert out.count() == merged.count()
