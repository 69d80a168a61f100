"""Plan properties: results do not depend on input partitioning, and plans keep their intended shape."""

import datetime as dt
import re

from pyspark.sql import functions as F
from footfall.operators import tickets as operators
from footfall.operators.tickets import daily_entrance, distinct_scans
from footfall.plans import forecasts, tickets
from tests.oracle import rows_of


def _rows(df):
    p = df.toPandas()
    return sorted(rows_of(p.to_dict("records"), list(p.columns)), key=str)


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_entrance_ignores_input_order_and_partitioning(spark, odd):
    scans = spark.read.parquet(f"{odd}/ticket_scans.parquet")
    shuffled = scans.repartition(7, F.rand(3)).orderBy(F.rand(5))
    assert _rows(daily_entrance(scans)) == _rows(daily_entrance(shuffled))


def test_scans_are_never_gathered_by_venue_day(spark, sf001):
    plan = _plan(tickets.entrance(spark, sf001)).split("== Initial Plan ==")[0]
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    by_scan = [k for k in keys if "scan_id" in k]
    assert len(by_scan) == 1 and len(keys) <= 3
    after_sums = plan[:plan.index(by_scan[0])]
    assert "partial_sum" in after_sums
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_copies_of_scans_are_found_without_hashing_them_all(spark):
    scans = [(1, "po", 2), (1, "po", 2), (1, "po", 3), (None, "vo", 1), (None, "vo", 1), (2, None, 0), (2, None, 0), (3, "po", 2)]
    found = distinct_scans(spark.createDataFrame(scans, "scan_id int, segment string, visitors int").repartition(3))
    assert found.columns == ["scan_id", "segment", "visitors"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(scans), key=str)
    assert "HashAggregate" not in _plan(found)


def test_tasks_sort_no_more_scans_when_there_are_more(spark, sf001, monkeypatch):
    monkeypatch.setattr(operators, "SCANS_PER_TASK", 500)
    scans = spark.read.parquet(f"{sf001}/ticket_scans.parquet")
    plan = _plan(operators.daily_entrance(scans))
    dealt = re.findall(r"Exchange hashpartitioning\(scan_id.*?, (\d+)\)", plan)
    assert dealt and min(map(int, dealt)) >= scans.count() / 500


def test_request_lookups_use_equi_joins(spark, sf001):
    for job in (forecasts.asof_demand_lags, forecasts.asof_rolling_window, forecasts.low_forecast_fallback):
        plan = _plan(job(spark, sf001))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__
