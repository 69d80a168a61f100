"""Planning jobs against their DuckDB statements, on the small and the odd tables."""

import pytest

from footfall.plans import planning as P
from footfall.plans import planning_sql as S
from tests.oracle import assert_same

CASES = [
    ("ingest_plan_sheets", ["venue_id", "source_file", "plan_date"]),
    ("booking_conversion", ["venue_id", "plan_date"]),
    ("forecast_mix_ratios", ["venue_id", "plan_date"]),
    ("forecast_trend_features", ["venue_id", "plan_date"]),
    ("demand_by_staffing_level", ["venue_id", "staffing_level"]),
    ("staffing_level_distribution", ["venue_id", "staffing_level"]),
    ("staffing_weekday_shares", ["venue_id", "weekday", "staffing_level"]),
    ("fill_numeric_median", ["venue_id", "source_file", "plan_date"]),
    ("fill_text_mode", ["venue_id", "source_file", "plan_date"]),
    ("load_latest_history", ["venue_id", "plan_date"]),
    ("plan_segment_shares", ["venue_id", "source_file", "plan_date"]),
    ("staffing_level_codes", ["venue_id", "source_file", "plan_date"]),
    ("trainable_staffing_days", ["venue_id", "plan_date"]),
    ("split_train_test", ["venue_id", "plan_date"]),
    ("stratified_staffing_split", ["venue_id", "plan_date"]),
    ("staffing_lags", ["venue_id", "plan_date"]),
    ("staffing_rolling_mode_stability", ["venue_id", "plan_date"]),
    ("weekday_expanding_staffing_mean", ["venue_id", "plan_date"]),
    ("confusion_matrix", ["venue_id", "split", "actual_level", "predicted_level"]),
    ("staffing_off_by_one", ["venue_id", "split"]),
    ("classification_metrics", ["venue_id", "split", "label"]),
    ("null_zero_profile", ["column_name"]),
    ("plan_accuracy_by_month", ["venue_id", "month"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, key):
    root = request.getfixturevalue(which)
    df = getattr(P, name)(spark, root)
    assert_same(df, getattr(S, name.upper() + "_SQL"), root, key)
