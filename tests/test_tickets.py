"""Ticket jobs against their DuckDB statements, on the small and the odd tables."""

import pytest

from footfall.plans import tickets as P
from footfall.plans import tickets_sql as S
from tests.oracle import assert_same

CASES = [
    ("ingest_ticket_scans", ["venue_id", "visit_date"]),
    ("daily_demand_vs_last_week", ["venue_id", "visit_date", "segment"]),
    ("demand_lag_features", ["venue_id", "visit_date", "segment"]),
    ("demand_rolling_features", ["venue_id", "visit_date", "segment"]),
    ("segment_group_history", ["venue_id", "visit_date", "group_name"]),
    ("rolling_median_min_max", ["venue_id", "visit_date"]),
    ("iqr_outlier_flags", ["venue_id", "visit_date"]),
    ("hourly_visitor_profile", ["venue_id", "year", "weekday"]),
    ("ticket_quality_report", ["venue_id", "source_file"]),
    ("hourly_counts", ["venue_id", "visit_date"]),
    ("export_header_collisions", ["source_file", "header"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, key):
    root = request.getfixturevalue(which)
    df = getattr(P, name)(spark, root)
    assert_same(df, getattr(S, name.upper() + "_SQL"), root, key)
