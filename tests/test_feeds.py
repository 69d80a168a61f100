"""Feed jobs against their DuckDB statements, on the small and the odd tables."""

import pytest

from footfall.plans import feeds as P
from footfall.plans import feeds_sql as S
from tests.oracle import assert_same

CASES = [
    ("ingest_rail_incidents", None),
    ("venue_disruptions_daily", ["venue_id", "disruption_date"]),
    ("ingest_station_weather", ["station_id", "obs_date"]),
    ("fill_forward_backward", ["station_id", "obs_date"]),
    ("interpolate_weather_gaps", ["station_id", "obs_date"]),
    ("weather_flags_bins", ["station_id", "obs_date"]),
    ("public_holiday_flags", ["country", "cal_date"]),
    ("school_holiday_flags", ["region_code", "cal_date"]),
    ("foreign_holiday_flags", ["cal_date"]),
    ("holiday_region_list", ["code"]),
    ("holiday_density", ["venue_id", "cal_date"]),
    ("holiday_effect_features", ["venue_id", "cal_date"]),
    ("staffing_interactions", ["venue_id", "cal_date"]),
    ("ingest_monthly_indicators", ["indicator", "province", "year", "month"]),
    ("hotel_season_indices", ["province", "year", "month"]),
    ("business_cultural_ratios", ["province", "year", "month"]),
    ("month_tourism_rank", ["province", "month"]),
    ("indicator_growth_momentum", ["indicator", "province", "year", "month"]),
    ("monthly_expected_baseline", ["province", "cal_date"]),
    ("ingest_holiday_calendar", ["holiday_id"]),
    ("flatten_weather_forecasts", ["fetch_id", "forecast_date"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, key):
    root = request.getfixturevalue(which)
    df = getattr(P, name)(spark, root)
    assert_same(df, getattr(S, name.upper() + "_SQL"), root, key)
