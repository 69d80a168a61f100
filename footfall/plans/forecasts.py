"""What-if request jobs and demand-history reports built on the daily entrance table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.constants import SEGMENT_COLUMNS, TARGETS
from footfall.functions.calendar import season_name
from footfall.operators import asof as A
from footfall.operators import ranges as R
from footfall.operators.evaluate import regression_report
from footfall.operators.store import VersionedTable, materialize, update_partitions, write_table
from footfall.plans.tickets import entrance
from footfall.session import scratch_path, table_path
from footfall.sources.raw import read_raw

SEG_NAMES = [n for n, _ in TARGETS]


def requests(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_requests(read_raw(spark, root, "scenario_requests"))


# Demand history against a last-week stand-in forecast ----------------------------

def _with_split(daily: DataFrame, test_share: float = 0.2) -> DataFrame:
    w = Window.partitionBy("venue_id").orderBy("visit_date")
    n = F.count(F.lit(1)).over(Window.partitionBy("venue_id"))
    return daily.withColumn("split", F.when(F.row_number().over(w) <= F.floor(n * F.lit(1.0 - test_share)), "train")
                            .otherwise("test"))


def attach_demand_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per venue-day, each target's stand-in forecast (count 7 days earlier) next to its actual count."""
    return _predictions_wide(entrance(spark, root))


def _predictions_wide(d: DataFrame) -> DataFrame:
    w = Window.partitionBy("venue_id").orderBy("visit_date")
    cols = []
    for _, c in TARGETS:
        cols += [F.lag(c, 7).over(w).cast("double").alias(f"{c}_pred"), F.col(c).cast("double").alias(f"{c}_actual")]
    return d.select("venue_id", "visit_date", *cols)


def _stand_in_long(daily: DataFrame) -> DataFrame:
    d = _with_split(_predictions_wide(daily))
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("target"), F.col(f"{c}_pred").alias("pred"),
                                           F.col(f"{c}_actual").alias("actual")) for _, c in TARGETS]))
    return d.select("venue_id", "visit_date", "split", stacked.alias("s")).select(
        "venue_id", "visit_date", "s.target", "s.pred", "s.actual", "split")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, R² and MAE of the last-week stand-in forecast per venue, target and split."""
    r = regression_report(_stand_in_long(entrance(spark, root)), ["venue_id", "target", "split"])
    return r.select("venue_id", "target", "split", "n_rows", "rmse", "mae", "r2")


def seasonal_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test-split stand-in forecast errors of the total by season and error band."""
    s = (_stand_in_long(entrance(spark, root))
         .where((F.col("target") == "total_visitors") & (F.col("split") == "test")
                & F.col("pred").isNotNull() & F.col("actual").isNotNull())
         .withColumn("season", season_name("visit_date")))
    r = regression_report(s, ["venue_id", "season"])
    ape = F.when(F.col("actual") != 0, F.abs(F.col("pred") - F.col("actual")) / F.col("actual"))
    bands = s.groupBy("venue_id", "season").agg(
        F.avg(F.coalesce((ape < 0.1), F.lit(False)).cast("double")).alias("share_lt10"),
        F.avg(F.coalesce((ape >= 0.1) & (ape < 0.2), F.lit(False)).cast("double")).alias("share_10_20"),
        F.avg(F.coalesce((ape >= 0.2) & (ape <= 0.3), F.lit(False)).cast("double")).alias("share_20_30"),
        F.avg(F.coalesce((ape > 0.3) | ape.isNull(), F.lit(False)).cast("double")).alias("share_gt30"))
    return r.join(bands, ["venue_id", "season"]).select(
        "venue_id", "season", "n_rows", "mae", "r2", "share_lt10", "share_10_20", "share_20_30", "share_gt30")


# Weather against attendance -----------------------------------------------------

def weather_demand_join(spark: SparkSession, root: str) -> DataFrame:
    """Each venue's daily total attendance paired with the weather at its station."""
    from footfall.plans.feeds import weather
    d = entrance(spark, root)
    v = read_raw(spark, root, "venues").select("venue_id", "weather_station_id")
    w = weather(spark, root).select(F.col("station_id").alias("weather_station_id"), F.col("obs_date").alias("visit_date"),
                                    "mean_temp_c", "precipitation_mm")
    return (d.join(v, "venue_id").join(w, ["weather_station_id", "visit_date"])
            .select("venue_id", "visit_date", "total_visitors", "mean_temp_c", "precipitation_mm",
                    F.date_format("visit_date", "EEEE").alias("weekday_name")))


def _corr(x, y):
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xx, yy = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    n = F.count(xx)
    sx, sy = F.stddev_samp(xx), F.stddev_samp(yy)
    return F.when((n >= 2) & (sx > 0) & (sy > 0), F.covar_samp(xx, yy) / (sx * sy))


def weather_demand_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among daily attendance, temperature and precipitation per venue."""
    j = weather_demand_join(spark, root)
    return j.groupBy("venue_id").agg(_corr("total_visitors", "mean_temp_c").alias("corr_total_temp"),
                                     _corr("total_visitors", "precipitation_mm").alias("corr_total_precip"),
                                     _corr("mean_temp_c", "precipitation_mm").alias("corr_temp_precip"))


def weather_trend_lines(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares lines of daily attendance on temperature and on precipitation per venue."""
    j = weather_demand_join(spark, root)
    stacked = F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("x"))
                                  for p in ("mean_temp_c", "precipitation_mm")]))
    long = j.select("venue_id", F.col("total_visitors").cast("double").alias("y"), stacked.alias("s")).select(
        "venue_id", "y", "s.predictor", "s.x").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = long.groupBy("venue_id", "predictor").agg(
        F.count(F.lit(1)).alias("n_rows"), F.var_pop("x").alias("vx"), F.covar_pop("x", "y").alias("cxy"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"))
    ok = (F.col("n_rows") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return g.select("venue_id", "predictor", slope.alias("slope"),
                    F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"), "n_rows")


# What-if requests ---------------------------------------------------------------

def request_context(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The daily history (written once) and the distinct requests with their venue's history bounds."""
    d = materialize(entrance(spark, root), spark, "history")
    r = requests(spark, root).join(A.history_bounds(d), "venue_id", "left")
    return d, r


def _recency(r: DataFrame) -> DataFrame:
    gap = F.datediff("target_date", "last_date")
    return r.select("request_id", "venue_id", "target_date", F.col("last_date").alias("last_history_date"),
                    gap.alias("gap_days"), F.coalesce(gap <= 30, F.lit(False)).alias("is_recent"))


def history_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Days between each request's date and the venue's latest attendance history."""
    d = entrance(spark, root)
    return _recency(requests(spark, root).join(A.history_bounds(d), "venue_id", "left"))


@A.once_per_day
def _lags(d: DataFrame, r: DataFrame) -> DataFrame:
    probes = r.select("request_id", "venue_id",
                      *[A.clamp_probe(F.date_sub("target_date", k)).alias(f"asof_lag_{k}") for k in (1, 7, 14, 28)])
    return A.lookup(probes, d, [f"asof_lag_{k}" for k in (1, 7, 14, 28)])


def asof_demand_lags(spark: SparkSession, root: str) -> DataFrame:
    """Count of each segment on the venue's latest history date <= target_date - k, k = 1, 7, 14, 28."""
    d, r = request_context(spark, root)
    return _lags(d, r).select("request_id", "segment", *[F.col(f"asof_lag_{k}").cast("long").alias(f"asof_lag_{k}")
                                                         for k in (1, 7, 14, 28)])


@A.once_per_day
def _same_weekday(d: DataFrame, r: DataFrame) -> DataFrame:
    cols = []
    for k in (7, 14, 21, 28):
        p = F.date_sub("target_date", k)
        same = A.latest_on_weekday(F.col("target_date"))
        probe = F.when(p > F.col("last_date"), F.when(same >= F.col("first_date"), same)).otherwise(A.clamp_probe(p))
        cols.append(probe.alias(f"v{k}"))
    v = A.lookup(r.select("request_id", "venue_id", *cols), d, ["v7", "v14", "v21", "v28"])
    vals = [F.col(f"v{k}") for k in (7, 14, 21, 28)]
    n = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in vals), F.lit(0))
    s = sum((F.coalesce(c, F.lit(0)) for c in vals), F.lit(0))
    return v.select("request_id", "segment", F.col("v7").cast("long").alias("sameday_lag_7"),
                    F.when(n > 0, s / n).alias("avg_4weeks_sameday"))


def asof_same_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Same-weekday attendance one to four weeks before each request's date."""
    return _same_weekday(*request_context(spark, root))


@A.once_per_day
def _rolling(d: DataFrame, r: DataFrame) -> DataFrame:
    long = A.segment_values(d).withColumnRenamed("_hd", "end")
    w = Window.partitionBy("venue_id", "segment").orderBy("end")
    stats = []
    for k in (7, 14, 30):
        fr = w.rowsBetween(-(k - 1), 0)
        n = F.count("value").over(fr)
        stats += [F.avg("value").over(fr).alias(f"asof_mean_{k}"),
                  F.when(n == 1, F.lit(0.0)).otherwise(F.stddev_samp("value").over(fr)).alias(f"asof_std_{k}")]
    rolled = long.select("venue_id", "segment", "end", *stats)
    end = A.clamp_probe(F.date_sub("target_date", 1))
    probes = r.select("request_id", "venue_id", end.alias("end"),
                      F.explode(F.array(*[F.lit(n) for n in SEG_NAMES])).alias("segment"))
    out = probes.join(rolled, ["venue_id", "end", "segment"], "left")
    return out.select("request_id", "segment", *[f"asof_{s}_{k}" for k in (7, 14, 30) for s in ("mean", "std")])


def asof_rolling_window(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of each segment over the 7, 14 and 30 days ending before each request's date."""
    return _rolling(*request_context(spark, root))


def _points(d: DataFrame, r: DataFrame) -> DataFrame:
    """Stand-in point forecast per request and segment: the as-of count seven days before."""
    return _lags(d, r).join(r.select("request_id", "venue_id", "target_date"), "request_id").select(
        "request_id", "venue_id", "target_date", "segment", F.col("asof_lag_7").alias("p"))


def _accuracy(d: DataFrame) -> DataFrame:
    """Test-split accuracy of the stand-in forecast per venue and target."""
    m = regression_report(_stand_in_long(d), ["venue_id", "target", "split"]).where(F.col("split") == "test")
    return m.select("venue_id", "target", "mae", "rmse", "r2")


def _error_ranges(pts, acc, r) -> DataFrame:
    return R.error_ranges(pts, acc, _recency(r).select("request_id", "is_recent"))


def error_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of high and medium confidence segments from hold-out errors; wider when history is stale."""
    d, r = request_context(spark, root)
    return _error_ranges(_points(d, r), _accuracy(d), r)


@A.once_per_day
def _cohorts(d: DataFrame, r: DataFrame) -> DataFrame:
    """Per request and low-tier segment: count, mean and sample std of comparable past days.

    Comparable days are the venue's history days before the request's date of the
    same day type (weekend or weekday), narrowed to the request's month when at
    least five remain. Day-type totals come from running sums on the gap-free
    history looked up at one date (an equi-join); month cohorts join on
    (venue, day type, month) once for each venue and date asked for.
    """
    long = A.segment_values(d).withColumnRenamed("_hd", "hd").where(F.col("segment").isin("PO", "VO", "Extern"))
    long = long.withColumn("we", (F.weekday("hd") >= 5).cast("int")).withColumn("value", F.col("value").cast("double"))
    asked = r.select("*", (F.weekday("target_date") >= 5).cast("int").alias("we"),
                     F.explode(F.array(F.lit("PO"), F.lit("VO"), F.lit("Extern"))).alias("segment"))
    mj = (asked.select("request_id", "venue_id", "segment", "we", "target_date", F.month("target_date").alias("m"))
          .join(long.withColumn("m", F.month("hd")), ["venue_id", "segment", "we", "m"])
          .where(F.col("hd") < F.col("target_date"))
          .groupBy("request_id", "segment")
          .agg(F.count(F.lit(1)).alias("mn"), F.avg("value").alias("mmean"), F.stddev_samp("value").alias("mstd")))
    w = Window.partitionBy("venue_id", "segment", "we").orderBy("hd").rowsBetween(Window.unboundedPreceding, 0)
    run = long.select("venue_id", "segment", "we", "hd", F.count(F.lit(1)).over(w).alias("tn"),
                      F.sum("value").over(w).alias("ts"), F.sum(F.col("value") * F.col("value")).over(w).alias("tss"))
    # Latest history date of the request's day type on or before the day before the request.
    probe = F.least(F.date_sub("target_date", 1), F.col("last_date"))
    wd = F.weekday(probe)
    step = F.when(F.col("we") == 1, F.when(wd >= 5, 0).otherwise(wd + 1)).otherwise(
        F.when(wd == 5, 1).when(wd == 6, 2).otherwise(0))
    hd = F.date_sub(probe, step.cast("int"))
    wk = asked.select("request_id", "venue_id", "segment", "we", F.when(hd >= F.col("first_date"), hd).alias("hd"))
    tj = wk.join(run, ["venue_id", "segment", "we", "hd"], "left")
    var = F.when(F.col("tn") > 1, (F.col("tss") - F.col("ts") * F.col("ts") / F.col("tn")) / (F.col("tn") - 1))
    tj = tj.select("request_id", "segment", "tn", (F.col("ts") / F.col("tn")).alias("tmean"),
                   F.sqrt(F.greatest(F.lit(0.0), var)).alias("tstd"))
    c = tj.join(mj, ["request_id", "segment"], "left")
    use_m = F.coalesce(F.col("mn"), F.lit(0)) >= 5
    return c.select("request_id", "segment",
                    F.when(use_m, F.col("mn")).otherwise(F.coalesce("tn", F.lit(0))).alias("c_n"),
                    F.when(use_m, F.col("mmean")).otherwise(F.col("tmean")).alias("c_mean"),
                    F.coalesce(F.when(use_m, F.col("mstd")).otherwise(F.col("tstd")), F.lit(0.0)).alias("c_std"))


def _cohort_blend(d, r, pts, acc) -> DataFrame:
    return R.cohort_blend(pts, acc.select("venue_id", "target", "r2"), _cohorts(d, r))


def cohort_blend(spark: SparkSession, root: str) -> DataFrame:
    """Low-confidence segment forecasts blended with the mean of comparable past days."""
    d, r = request_context(spark, root)
    return _cohort_blend(d, r, _points(d, r), _accuracy(d))


@A.once_per_day
def _weekday_month_medians(d: DataFrame, r: DataFrame) -> DataFrame:
    """Median count per request and segment over the venue's earlier days on the same weekday and month."""
    long = A.segment_values(d).withColumnRenamed("_hd", "hd")
    long = long.select("venue_id", "segment", "hd", F.col("value").cast("double").alias("value"),
                       F.weekday("hd").alias("wd"), F.month("hd").alias("m"))
    rq = r.select("request_id", "venue_id", "target_date", F.weekday("target_date").alias("wd"),
                  F.month("target_date").alias("m"))
    return (rq.join(long, ["venue_id", "wd", "m"]).where(F.col("hd") < F.col("target_date"))
            .groupBy("request_id", "segment").agg(F.median("value").alias("m")))


def _final_ranges(spark, d, r) -> tuple[DataFrame, DataFrame]:
    pts = materialize(_points(d, r), spark, "request_points")
    acc = materialize(_accuracy(d), spark, "holdout_accuracy")
    ranges = _error_ranges(pts, acc, r).unionByName(_cohort_blend(d, r, pts, acc))
    return R.low_forecast_fallback(ranges, _weekday_month_medians(d, r)), acc


def low_forecast_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Final ranges for all segments, implausibly low points replaced by the typical weekday-month value."""
    d, r = request_context(spark, root)
    return _final_ranges(spark, d, r)[0]


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Display table per request and segment: whole-number forecast and range, tier, R² and stale flag."""
    d, r = request_context(spark, root)
    f, acc = _final_ranges(spark, d, r)
    rec = _recency(r).select("request_id", "venue_id", "is_recent")
    x = (f.join(rec, "request_id").withColumn("target", R.target_column())
         .join(acc.select("venue_id", "target", "r2"), ["venue_id", "target"], "left"))
    conf = F.array_join(F.transform(F.split("tier", "_"), lambda s: F.initcap(s)), "_")
    return x.select("request_id", "segment", F.col("point").cast("long").alias("forecast"),
                    F.col("lower").cast("long").alias("minimum"), F.col("upper").cast("long").alias("maximum"),
                    conf.alias("confidence"), "r2", (~F.col("is_recent")).alias("stale_history"))


# Request validation and history write-back ----------------------------------------

VALIDATION_CHECKS = [
    ("mean_temp_c", lambda: F.col("mean_temp_c").between(-10, 40)),
    ("precipitation_mm", lambda: F.col("precipitation_mm").between(0, 100)),
    ("sunshine_hours", lambda: F.col("sunshine_hours").between(0, 16)),
    ("events_count", lambda: F.col("events_count") >= 0),
    ("equipment_faults", lambda: (F.size("equipment_faults") == 6)
     & F.forall("equipment_faults", lambda x: x.isNotNull() & x.between(0, 10))),
    ("disruption_minutes", lambda: F.col("disruption_minutes") >= 0),
    ("disruption_count", lambda: F.col("disruption_count") >= 0),
]


def validated_requests(reqs: DataFrame) -> DataFrame:
    """Requests with defaults filled and the list of failed checks."""
    flags = ["school_holiday", "public_holiday", "holiday_de", "holiday_be", "holiday_fr", "holiday_it", "holiday_gb"]
    filled = reqs.select(
        "request_id", "venue_id", "target_date", "submitted_at",
        F.coalesce("mean_temp_c", F.lit(15.0)).alias("mean_temp_c"),
        F.coalesce("precipitation_mm", F.lit(0.0)).alias("precipitation_mm"),
        F.coalesce("sunshine_hours", F.lit(6.0)).alias("sunshine_hours"),
        F.coalesce("events_count", F.lit(2).cast("long")).alias("events_count"),
        F.coalesce("equipment_faults", F.array(*[F.lit(0).cast("long")] * 6)).alias("equipment_faults"),
        F.coalesce("is_open", F.when(F.weekday("target_date") == 0, 0).otherwise(1)).cast("int").alias("is_open"),
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in flags],
        F.coalesce("disruption_minutes", F.lit(0.0)).alias("disruption_minutes"),
        F.coalesce("disruption_count", F.lit(0).cast("long")).alias("disruption_count"),
    ).withColumn("holiday_nl", F.col("public_holiday"))
    errs = F.array_compact(F.array(*[F.when(~F.coalesce(check(), F.lit(False)), F.lit(name))
                                     for name, check in VALIDATION_CHECKS]))
    return filled.withColumn("errors", errs).withColumn("is_valid", F.size("errors") == 0)


def validate_scenario_requests(spark: SparkSession, root: str) -> DataFrame:
    """Fill request defaults, check bounds and quarantine invalid requests with their errors."""
    v = validated_requests(requests(spark, root))
    write_table(v.where(~F.col("is_valid")), spark, "request_quarantine")
    return v.select("request_id", "venue_id", "target_date", "mean_temp_c", "precipitation_mm", "sunshine_hours",
                    "events_count", "equipment_faults", "is_open", "public_holiday", "holiday_nl", "school_holiday",
                    "disruption_minutes", "disruption_count", "errors", "is_valid")


def write_back_forecasts(spark: SparkSession, root: str, as_of: str = "2025-04-30") -> DataFrame:
    """Upsert next-day what-if forecasts into the attendance history; actuals stay, and so do the files of untouched months."""
    d, r = request_context(spark, root)
    probes = r.select("request_id", "venue_id", A.clamp_probe(F.date_sub("target_date", 7)).alias("p7"))
    wide = d.select("venue_id", F.col("visit_date").alias("p7"), *[F.col(c).cast("double").alias(c) for c in SEGMENT_COLUMNS])
    fc = probes.join(wide, ["venue_id", "p7"], "left")
    cand = (r.where(F.col("target_date") <= F.date_add(F.to_date(F.lit(as_of)), 1))
            .select("request_id", "venue_id", F.col("target_date").alias("visit_date"), "submitted_at")
            .join(d.select("venue_id", "visit_date"), ["venue_id", "visit_date"], "left_anti"))
    win = Window.partitionBy("venue_id", "visit_date").orderBy(F.col("submitted_at").desc(), F.col("request_id").desc())
    chosen = cand.withColumn("_rn", F.row_number().over(win)).where("_rn = 1").join(fc, ["request_id", "venue_id"])
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in SEGMENT_COLUMNS), F.lit(0.0))
    new_rows = chosen.select("venue_id", "visit_date", *SEGMENT_COLUMNS, total.alias("total_visitors"),
                             F.lit(True).alias("has_predictions"),
                             F.col("submitted_at").cast("timestamp").alias("prediction_made_date"))
    hist = d.select("venue_id", "visit_date", *[F.col(c).cast("double").alias(c) for c in SEGMENT_COLUMNS],
                    F.col("total_visitors").cast("double").alias("total_visitors"), F.lit(False).alias("has_predictions"),
                    F.lit(None).cast("timestamp").alias("prediction_made_date"))
    out = hist.unionByName(new_rows)
    return update_history(spark, out)


def update_history(spark: SparkSession, history: DataFrame) -> DataFrame:
    """Bring the stored attendance history up to date, month by month."""
    by_month = history.withColumn("visit_month", F.trunc("visit_date", "month"))
    return update_partitions(by_month, table_path(spark, "attendance_history"), "visit_month").drop("visit_month")


def snapshot_history_versions(spark: SparkSession, root: str, n_writes: int = 8) -> DataFrame:
    """Write the entrance table n_writes times as versions and list the retained ones."""
    table = VersionedTable(spark, scratch_path(spark, "history_versions"), keep=6)
    table.write(entrance(spark, root))
    for _ in range(n_writes - 1):
        # Each later write copies the current version, so the daily table is computed once.
        table.write(table.read())
    cur = table.current_version()
    rows = [(v, v == cur, table.read(v).count()) for v in table.versions()]
    return spark.createDataFrame(rows, "version bigint, is_current boolean, row_count bigint")
