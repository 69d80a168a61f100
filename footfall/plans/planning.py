"""Planning-sheet jobs: the cleaned plan table, plan ratios, staffing history and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.parse import feature_level_code, level_code
from footfall.operators import planning as PL
from footfall.operators import staffing as ST
from footfall.operators.encode import apply_levels, fit_levels
from footfall.operators.evaluate import classification_report
from footfall.operators.splits import split_by_class
from footfall.operators.store import write_table
from footfall.sources.raw import read_raw


def plan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned plan rows (dates parsed, counts typed), re-sent rows included."""
    return PL.clean_plan_rows(read_raw(spark, root, "plan_days"))


def first_plan_rows(spark: SparkSession, root: str) -> DataFrame:
    return PL.first_plan_per_day(plan_rows(spark, root))


def trainable(spark: SparkSession, root: str) -> DataFrame:
    return PL.trainable_days(plan_rows(spark, root))


def trainable_split(spark: SparkSession, root: str, test_share: float = 0.2) -> DataFrame:
    return PL.split_by_time(trainable(spark, root), test_share)


def ingest_plan_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Clean the planning sheets into typed rows; rows with unreadable dates go to a quarantine table."""
    raw = read_raw(spark, root, "plan_days")
    write_table(PL.quarantined_plan_rows(raw), spark, "plan_quarantine")
    return write_table(PL.clean_plan_rows(raw).select(*PL.INGEST_COLUMNS), spark, "plan_clean")


def booking_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of booked primary and secondary school visitors that came, per venue-day."""
    p = first_plan_rows(spark, root)
    return p.select("venue_id", "plan_date",
                    F.try_divide("act_po", "booked_po").alias("po_conversion"),
                    F.try_divide("act_vo", "booked_vo").alias("vo_conversion"))


def forecast_mix_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Each planned segment's share of the planned total, 0 when undefined."""
    p = first_plan_rows(spark, root)
    parts = [("mix_rec_nl", "fc_rec_nl"), ("mix_rec_foreign", "fc_rec_foreign"), ("mix_schools", "fc_schools"),
             ("mix_student", "fc_student"), ("mix_extern", "fc_extern")]
    return p.select("venue_id", "plan_date",
                    *[F.coalesce(F.try_divide(c, "fc_total"), F.lit(0.0)).alias(n) for n, c in parts])


def forecast_trend_features(spark: SparkSession, root: str) -> DataFrame:
    """Change of the planned total against 3 and 7 calendar days earlier."""
    p = first_plan_rows(spark, root)
    w = Window.partitionBy("venue_id").orderBy(F.unix_date("plan_date"))
    prev = {k: F.first("fc_total").over(w.rangeBetween(-k, -k)) for k in (3, 7)}
    return p.select("venue_id", "plan_date", *[(F.col("fc_total") - prev[k]).alias(f"fc_trend_{k}") for k in (3, 7)])


def demand_by_staffing_level(spark: SparkSession, root: str) -> DataFrame:
    """Attendance statistics of the days planned at each staffing level."""
    p = first_plan_rows(spark, root).where(F.col("staffing_level").isNotNull())
    t = F.col("act_total")
    return p.groupBy("venue_id", "staffing_level").agg(
        F.count(F.lit(1)).alias("days"),
        F.bround(F.avg(t), 2).alias("mean_total"),
        F.bround(F.median(t), 2).alias("median_total"),
        F.bround(F.stddev_samp(t), 2).alias("std_total"),
        F.bround(F.min(t), 2).alias("min_total"),
        F.bround(F.max(t), 2).alias("max_total"),
    )


def staffing_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of planned days per staffing level, a missing level shown as 'Unknown'."""
    p = first_plan_rows(spark, root)
    return (p.groupBy("venue_id", F.coalesce("staffing_level", F.lit("Unknown")).alias("staffing_level"))
            .agg(F.count(F.lit(1)).alias("days")))


def staffing_weekday_shares(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of each weekday's planned days at each staffing level."""
    p = first_plan_rows(spark, root).where(F.col("staffing_level").isNotNull())
    g = p.groupBy("venue_id", F.weekday("plan_date").alias("weekday"), "staffing_level").agg(F.count(F.lit(1)).alias("n"))
    tot = F.sum("n").over(Window.partitionBy("venue_id", "weekday"))
    return g.select("venue_id", "weekday", "staffing_level", F.bround(100.0 * F.col("n") / tot, 1).alias("share_pct"))


def null_zero_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count, zero count and null percentage of every planning-sheet column."""
    raw = read_raw(spark, root, "plan_days")
    numeric = {f.name for f in raw.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "short", "float", "decimal")}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in raw.columns:
        zero = (F.col(c) == 0) if c in numeric else F.col(c).isin("", "0")
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.count_if(zero).alias(f"z_{c}")]
    one = raw.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"),
                                           F.col(f"z_{c}").alias("zero_count")) for c in raw.columns]))
    return one.select("_n", stacked.alias("s")).select(
        "s.column_name", "s.null_count", "s.zero_count",
        F.bround(F.try_divide(100.0 * F.col("s.null_count"), F.col("_n")), 2).alias("null_pct"))


def fill_numeric_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing planned and actual totals replaced by the venue's exact median (0 without values)."""
    p = plan_rows(spark, root)
    w = Window.partitionBy("venue_id")
    cols = {c: F.coalesce(F.col(c), F.percentile(F.col(c), F.lit(0.5)).over(w), F.lit(0.0)).alias(c)
            for c in ("act_total", "fc_total")}
    return p.select("venue_id", "source_file", "plan_date", cols["act_total"], cols["fc_total"])


def fill_text_mode(spark: SparkSession, root: str) -> DataFrame:
    """Missing status and staffing level replaced by the venue's most frequent value ('0' without values)."""
    p = plan_rows(spark, root).select("venue_id", "source_file", "plan_date",
                                      F.trim("status").alias("status"), "staffing_level")
    w = Window.partitionBy("venue_id")
    return p.select("venue_id", "source_file", "plan_date",
                    *[F.coalesce(F.col(c), F.mode(c, deterministic=True).over(w), F.lit("0")).alias(c)
                      for c in ("status", "staffing_level")])


def load_latest_history(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each venue-day's plan row, whole."""
    p = PL.latest_plan_per_day(plan_rows(spark, root))
    return p.select("venue_id", "plan_date", "source_file", "act_total", "fc_total", "staffing_level")


def plan_segment_shares(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of each day's actual visitors per segment group."""
    p = plan_rows(spark, root)
    parts = [("share_rec_nl", "act_rec_nl"), ("share_rec_foreign", "act_rec_foreign"), ("share_schools", "act_schools"),
             ("share_student", "act_student"), ("share_extern", "act_extern")]
    return p.select("venue_id", "source_file", "plan_date",
                    *[F.coalesce(F.try_divide(F.lit(100.0) * F.col(c), F.col("act_total")), F.lit(0.0)).alias(n)
                      for n, c in parts])


def staffing_level_codes(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal code of each plan row's staffing level, with the cleaning and feature defaults."""
    p = plan_rows(spark, root)
    return p.select("venue_id", "source_file", "plan_date", "staffing_level",
                    level_code("staffing_level").alias("level_code"),
                    feature_level_code("staffing_level").alias("feature_code"))


def trainable_staffing_days(spark: SparkSession, root: str) -> DataFrame:
    """Open days with a known, non-closed staffing level."""
    return trainable(spark, root).select("venue_id", "plan_date", "staffing_level", "level_code")


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Each venue's trainable days split by time: the first 80% train, the rest test."""
    return trainable_split(spark, root).select("venue_id", "plan_date", "split")


def stratified_staffing_split(spark: SparkSession, root: str) -> DataFrame:
    """Trainable days split at random, with a fifth of the days of every staffing level for testing."""
    return (split_by_class(trainable(spark, root), "level_code", ["venue_id", "plan_date"])
            .select("venue_id", "plan_date", "level_code", "split"))


def staffing_lags(spark: SparkSession, root: str) -> DataFrame:
    """Staffing levels one, seven and fourteen trainable days back."""
    cols = ST.staffing_lag_columns()
    return trainable(spark, root).select("venue_id", "plan_date",
                                         *[c.alias(n) for n, c in cols.items()])


def staffing_rolling_mode_stability(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent recent staffing level and its share over the previous 7 and 14 trainable days."""
    cols = ST.rolling_mode_stability_columns()
    order = ["crew_mode_7", "crew_stability_7", "crew_mode_14", "crew_stability_14"]
    return trainable(spark, root).select("venue_id", "plan_date", *[cols[n].alias(n) for n in order])


def weekday_expanding_staffing_mean(spark: SparkSession, root: str) -> DataFrame:
    """Running mean of earlier staffing levels on the same weekday."""
    return trainable(spark, root).select("venue_id", "plan_date",
                                         ST.weekday_expanding_mean().alias("weekday_crew_avg"))


def _stand_in(spark, root):
    return ST.stand_in_predictions(trainable_split(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support of the last-week stand-in staffing prediction."""
    return classification_report(_stand_in(spark, root), ["venue_id", "split"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of actual against stand-in predicted staffing level per venue and split."""
    s = _stand_in(spark, root)
    return (s.groupBy("venue_id", "split", F.col("actual").alias("actual_level"),
                      F.col("predicted").alias("predicted_level"))
            .agg(F.count(F.lit(1)).alias("days")))


def staffing_off_by_one(spark: SparkSession, root: str) -> DataFrame:
    """Shares of exact, one-level-off and worse stand-in staffing predictions."""
    s = _stand_in(spark, root)
    diff = F.abs(F.col("actual_code") - F.col("pred_code"))
    return s.groupBy("venue_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((diff == 0).cast("double")).alias("exact_share"),
        F.avg((diff == 1).cast("double")).alias("off_by_one_share"),
        F.avg((diff > 1).cast("double")).alias("worse_share"))


def plan_accuracy_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute, signed and percentage error of the planned total per venue and month."""
    p = first_plan_rows(spark, root).where(F.col("act_total").isNotNull() & F.col("fc_total").isNotNull())
    err = F.col("act_total") - F.col("fc_total")
    pct = F.when(F.col("fc_total") > 0, F.abs(err) / F.col("fc_total") * 100.0)
    return p.groupBy("venue_id", F.trunc("plan_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(err)).alias("mean_abs_error"), F.avg(err).alias("mean_error"),
        F.avg(pct).alias("mean_abs_pct_error"))


#: Text columns of the planning sheets whose codes models use.
CODED_TEXT = ["weekday_name", "status", "school_vacation", "vacation_region", "holiday_name", "event_name", "fc_staffing_level"]


def encode_with_saved_levels(spark: SparkSession, root: str, cut: str = "2024-09-01") -> DataFrame:
    """Codes of the planning sheets' texts: levels come from rows before ``cut`` and are saved; later rows only use them."""
    rows = plan_rows(spark, root).withColumn("is_training", F.col("plan_date") < F.lit(cut).cast("date"))
    levels = write_table(fit_levels(rows.where("is_training"), CODED_TEXT), spark, "plan_text_levels")
    return apply_levels(rows, levels, CODED_TEXT).select(
        "venue_id", "source_file", "plan_date", "is_training", *(f"{c}_code" for c in CODED_TEXT))
