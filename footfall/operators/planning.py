"""Planning sheets: typed rows, status flags, plan-versus-actual and one row per venue-day.

A sheet row is small and sheets grow with venues x days, so every step here is
a narrow projection or a window partitioned by venue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.constants import WEEKEND_NAMES
from footfall.functions.parse import level_code, parse_count, parse_sheet_date

ACTUAL_COLUMNS = ["act_rec_nl", "act_rec_foreign", "act_schools", "act_student", "act_extern", "act_po", "act_vo",
                  "act_total"]
PLAN_COLUMNS = ["fc_rec_nl", "fc_rec_foreign", "fc_schools", "fc_student", "fc_extern", "booked_po", "booked_vo",
                "fc_total"]
COUNT_COLUMNS = ACTUAL_COLUMNS + PLAN_COLUMNS

INGEST_COLUMNS = ["venue_id", "source_file", "plan_date", "is_open", "is_weekend", "school_holiday", "public_holiday",
                  "has_event", "act_total", "fc_total", "plan_accuracy", "plan_error", "plan_error_pct",
                  "staffing_level", "day_of_year", "is_month_start", "is_month_end", "holiday_event",
                  "school_holiday_weekend"]


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def parse_plan_rows(plan: DataFrame) -> DataFrame:
    """All sheet rows with ``plan_date`` parsed (null when the date is unreadable) and counts typed."""
    return plan.select(
        "*",
        parse_sheet_date("sheet_date").alias("plan_date"),
        *[parse_count(c).alias(f"_n_{c}") for c in COUNT_COLUMNS],
    )


def clean_plan_rows(plan: DataFrame) -> DataFrame:
    """Rows whose sheet date parses, typed and flagged. Re-sent rows stay separate.

    Keeps the raw text columns for later steps and adds the typed columns of
    the cleaned plan table.
    """
    p = parse_plan_rows(plan).where(F.col("plan_date").isNotNull())
    d = F.col("plan_date")
    status = F.lower(F.trim(F.col("status")))
    weekend = _flag(F.lower(F.col("weekday_name")).isin(*WEEKEND_NAMES))
    school = _flag(F.col("school_vacation").isNotNull())
    public = _flag(F.col("holiday_name").isNotNull())
    event = _flag(F.col("event_name").isNotNull())
    act, fc = F.col("_n_act_total"), F.col("_n_fc_total")
    err = act - fc
    typed = {c: F.col(f"_n_{c}") for c in COUNT_COLUMNS}
    return p.select(
        "venue_id", "source_file", "plan_date", "sheet_date", "weekday_name", "status",
        "school_vacation", "vacation_region", "holiday_name", "event_name", "fc_staffing_level", "fc_comment",
        _flag(status == "open").alias("is_open"),
        weekend.alias("is_weekend"),
        school.alias("school_holiday"),
        public.alias("public_holiday"),
        event.alias("has_event"),
        *[typed[c].alias(c) for c in COUNT_COLUMNS],
        F.try_divide(act, fc).alias("plan_accuracy"),
        err.alias("plan_error"),
        F.try_divide(F.lit(100.0) * err, fc).alias("plan_error_pct"),
        F.trim(F.col("staffing_level")).alias("staffing_level"),
        F.dayofyear(d).alias("day_of_year"),
        _flag(F.dayofmonth(d) == 1).alias("is_month_start"),
        _flag(d == F.last_day(d)).alias("is_month_end"),
        (public * event).alias("holiday_event"),
        (school * weekend).alias("school_holiday_weekend"),
    )


def quarantined_plan_rows(plan: DataFrame) -> DataFrame:
    """Sheet rows whose date does not parse, with the reason."""
    return (parse_plan_rows(plan).where(F.col("plan_date").isNull())
            .select(*plan.columns, F.lit("sheet_date does not parse as dd-MMM-yy").alias("quarantine_reason")))


def _pick_one(clean: DataFrame, ascending: bool) -> DataFrame:
    o = F.col("source_file").asc_nulls_last() if ascending else F.col("source_file").desc_nulls_last()
    w = Window.partitionBy("venue_id", "plan_date").orderBy(
        o, F.col("act_total").asc_nulls_last(), F.col("fc_total").asc_nulls_last(),
        F.col("staffing_level").asc_nulls_last(), F.col("status").asc_nulls_last())
    return clean.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_plan_per_day(clean: DataFrame) -> DataFrame:
    """One row per venue and plan_date: the one from the smallest source file (the original sheet)."""
    return _pick_one(clean, ascending=True)


def latest_plan_per_day(clean: DataFrame) -> DataFrame:
    """One row per venue and plan_date: the one from the greatest source file (the latest re-send)."""
    return _pick_one(clean, ascending=False)


def value_in_first_file(col: str) -> Column:
    """Aggregate: the value in the smallest source file, the smallest one known if that file has several."""
    rank = F.struct(F.col("source_file").isNull().alias("no_file"), F.col("source_file").alias("file"),
                    F.col(col).isNull().alias("no_value"), F.col(col).alias("value"))
    return F.min(rank)["value"]


def value_in_last_file(col: str) -> Column:
    """Aggregate: the value in the greatest source file, the greatest one known if that file has several."""
    return F.max(F.struct(F.col("source_file").alias("file"), F.col(col).alias("value")))["value"]


def with_level_codes(df: DataFrame, col: str = "staffing_level") -> DataFrame:
    return df.withColumn("level_code", level_code(col))


def trainable_days(clean: DataFrame) -> DataFrame:
    """Open days with a known, non-closed staffing level (codes 2-6), one per venue-day."""
    first = with_level_codes(first_plan_per_day(clean))
    return first.where((F.col("is_open") == 1) & F.col("level_code").between(2, 6))


def split_by_time(days: DataFrame, test_share: float = 0.2, date_col: str = "plan_date",
                  keys: tuple[str, ...] = ("venue_id",)) -> DataFrame:
    """Per venue, the first floor(n x (1 - test_share)) days are 'train', the rest 'test'."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rn = F.row_number().over(w)
    cut = F.floor(n * F.lit(1.0 - test_share))
    return days.withColumn("split", F.when(rn <= cut, "train").otherwise("test"))
