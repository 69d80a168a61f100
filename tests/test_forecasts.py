"""Request and demand-history jobs against their DuckDB statements."""

import pytest

from footfall.plans import forecasts as P
from footfall.plans import forecasts_sql as S
from tests.oracle import assert_same

CASES = [
    ("attach_demand_predictions", ["venue_id", "visit_date"]),
    ("regression_metrics", ["venue_id", "target", "split"]),
    ("seasonal_error_metrics", ["venue_id", "season"]),
    ("weather_demand_join", ["venue_id", "visit_date"]),
    ("weather_demand_correlation", ["venue_id"]),
    ("weather_trend_lines", ["venue_id", "predictor"]),
    ("history_gap_days", ["request_id"]),
    ("asof_demand_lags", ["request_id", "segment"]),
    ("asof_same_weekday", ["request_id", "segment"]),
    ("asof_rolling_window", ["request_id", "segment"]),
    ("error_ranges", ["request_id", "segment"]),
    ("cohort_blend", ["request_id", "segment"]),
    ("low_forecast_fallback", ["request_id", "segment"]),
    ("forecast_summary", ["request_id", "segment"]),
    ("validate_scenario_requests", ["request_id"]),
    ("write_back_forecasts", ["venue_id", "visit_date"]),
    ("snapshot_history_versions", ["version"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, key):
    root = request.getfixturevalue(which)
    df = getattr(P, name)(spark, root)
    assert_same(df, getattr(S, name.upper() + "_SQL"), root, key)
