"""Raw feed tables as landed in Parquet, one folder per feed set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "venues", "ticket_scans", "plan_days", "rail_incidents", "station_weather",
    "weather_forecasts", "holiday_periods", "monthly_figures", "region_daily", "scenario_requests",
)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
