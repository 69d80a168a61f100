"""Ticket jobs: the entrance table and the demand series built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.constants import SEGMENT_GROUPS, TOTAL_COLUMN
from footfall.functions.parse import standard_name
from footfall.operators import tickets as T
from footfall.operators.series import lag_columns, same_weekday_columns, trailing_columns
from footfall.operators.store import write_sorted, write_table
from footfall.sources.raw import read_raw

KEYS = ["venue_id", "segment"]


def entrance(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily visitors per venue and segment (not written)."""
    return T.daily_entrance(read_raw(spark, root, "ticket_scans"))


def entrance_long(spark: SparkSession, root: str) -> DataFrame:
    """The entrance table as one row per venue, date and segment, the total included."""
    return T.segments_long(entrance(spark, root))


def ingest_ticket_scans(spark: SparkSession, root: str) -> DataFrame:
    """Clean raw scans into the daily entrance table and write it, replacing the previous one."""
    return write_table(entrance(spark, root), spark, "entrance")


def export_entrance_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily entrance table sorted by date and venue, for readers that take its files in order."""
    return write_sorted(entrance(spark, root), spark, "entrance_by_date", ["visit_date", "venue_id"])


def daily_demand_vs_last_week(spark: SparkSession, root: str) -> DataFrame:
    """Daily visitors per venue and segment against the same day last week and the trailing week."""
    long = entrance_long(spark, root)
    lag = lag_columns("visitors", KEYS, "visit_date", [7])["lag_7"]
    trail = trailing_columns("visitors", KEYS, "visit_date", [7], stats=("mean",))["rolling_mean_7"]
    return long.select(
        "venue_id", "visit_date", "segment", "visitors",
        lag.alias("last_week"), (F.col("visitors") - lag).alias("change_vs_last_week"),
        trail.alias("trailing_7_mean"))


def demand_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Lags 1, 7, 14, 28 and same-weekday features per venue, segment and day."""
    long = entrance_long(spark, root)
    cols = lag_columns("visitors", KEYS, "visit_date", [1, 7, 14, 28])
    cols.update(same_weekday_columns("visitors", KEYS, "visit_date"))
    return long.select("venue_id", "visit_date", "segment", *[c.alias(n) for n, c in cols.items()])


def demand_rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of the 7, 14 and 30 days before each day."""
    long = entrance_long(spark, root)
    cols = trailing_columns("visitors", KEYS, "visit_date", [7, 14, 30])
    order = [f"rolling_{s}_{w}" for w in (7, 14, 30) for s in ("mean", "std")]
    return long.select("venue_id", "visit_date", "segment", *[cols[n].alias(n) for n in order])


def segment_group_history(spark: SparkSession, root: str) -> DataFrame:
    """Lags and trailing means of the recreational and educational group totals."""
    daily = entrance(spark, root)
    groups = F.explode(F.array(*[
        F.struct(F.lit(g).alias("group_name"),
                 sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0)).cast("long").alias("group_visitors"))
        for g, cols in SEGMENT_GROUPS.items()
    ]))
    long = daily.select("venue_id", "visit_date", groups.alias("_g")).select("venue_id", "visit_date", "_g.*")
    keys = ["venue_id", "group_name"]
    lags = lag_columns("group_visitors", keys, "visit_date", [1, 7, 14, 28])
    means = trailing_columns("group_visitors", keys, "visit_date", [7, 14, 30], stats=("mean",))
    return long.select("venue_id", "visit_date", "group_name", "group_visitors",
                       *[c.alias(n) for n, c in lags.items()],
                       *[means[f"rolling_mean_{w}"].alias(f"rolling_mean_{w}") for w in (7, 14, 30)])


def rolling_median_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Trailing median, minimum and maximum of daily total visitors over 7, 14 and 30 days."""
    daily = entrance(spark, root)
    cols = trailing_columns(TOTAL_COLUMN, ["venue_id"], "visit_date", [7, 14, 30], stats=("median", "min", "max"))
    order = [f"rolling_{s}_{w}" for w in (7, 14, 30) for s in ("median", "min", "max")]
    return daily.select("venue_id", "visit_date", *[cols[n].alias(n) for n in order])


def iqr_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag venue-days outside 1.5 interquartile ranges of the venue's daily totals."""
    daily = entrance(spark, root)
    # One pass: the venue's quartiles as a window over its days (a venue's days are one partition anyway).
    qs = F.percentile(F.col(TOTAL_COLUMN).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).over(
        Window.partitionBy("venue_id"))
    x = daily.select("venue_id", "visit_date", TOTAL_COLUMN, qs.alias("_q")).select(
        "venue_id", "visit_date", TOTAL_COLUMN, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return (x.select("venue_id", "visit_date", TOTAL_COLUMN, "q1", "q3",
                    ((F.col(TOTAL_COLUMN) < F.col("q1") - 1.5 * iqr)
                     | (F.col(TOTAL_COLUMN) > F.col("q3") + 1.5 * iqr)).alias("is_outlier")))


def hourly_visitor_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean visitors per opening hour by venue, year and weekday; written as the hourly profile table."""
    return write_table(T.hourly_profile(read_raw(spark, root, "ticket_scans")), spark, "hourly_profile")


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visitors per venue, day and opening hour with the day total, all visitor groups counted."""
    return T.hourly_counts(read_raw(spark, root, "ticket_scans"))


def ticket_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows by data problem per venue and export file."""
    return T.quality_report(read_raw(spark, root, "ticket_scans"))


def approx_distinct_scans(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and approximate distinct scans per venue and month, to size repeated exports."""
    return T.approx_distinct_by_month(read_raw(spark, root, "ticket_scans"))


def approx_visit_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visitors per scan by venue and segment."""
    return T.approx_visit_quantiles(read_raw(spark, root, "ticket_scans"))


def export_header_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Standard column name of every visitor group in each ticket export, and whether another group would share it."""
    headers = (read_raw(spark, root, "ticket_scans").where("visitor_group is not null")
               .groupBy("source_file", F.col("visitor_group").alias("header")).agg(F.count("*").alias("scans"))
               .withColumn("standard_name", standard_name("header")))
    same = F.count("*").over(Window.partitionBy("source_file", "standard_name"))
    return headers.select("source_file", "header", "standard_name", "scans", (same > 1).alias("collides"))
