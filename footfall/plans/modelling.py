"""The daily modelling table: sources merged on a venue-day spine, imputed, and the staffing request features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.constants import DEFAULT_END, DEFAULT_START
from footfall.functions.calendar import weather_flags
from footfall.operators import asof as A
from footfall.operators import planning as PL
from footfall.operators import staffing as ST
from footfall.operators.regression import fit_ols, predict
from footfall.operators.store import materialize, write_table
from footfall.plans import feeds
from footfall.plans.planning import plan_rows, trainable_split
from footfall.plans.tickets import entrance
from footfall.sources.raw import read_raw

# Provinces of the regional hotel sheet, as named in the feed; output columns are hotel_<lower-case name>.
HOTEL_PROVINCES = ["Westmark", "Oostveld", "Zeeroord", "Heidegaard", "Rivierland", "Duinhoven", "Veenstede", "Kroonmark"]
# Provinces whose daily hotel figures predict disruptions.
DISRUPTION_PROVINCES = ["Westmark", "Oostveld", "Zeeroord"]


def _spine(spark, root, start, end) -> DataFrame:
    v = read_raw(spark, root, "venues")
    return v.select("venue_id", "region_code", "province", "weather_station_id",
                    F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("cal_date"))


def region_days(spark: SparkSession, root: str) -> DataFrame:
    """One region_daily row per date and province: smallest non-null hotel figure, then smallest event count."""
    rd = read_raw(spark, root, "region_daily")
    w = Window.partitionBy("obs_date", "province").orderBy(F.col("hotel_guests_k").asc_nulls_last(),
                                                            F.col("event_count").asc_nulls_last())
    return rd.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def region_hotel_pivot(spark: SparkSession, root: str, provinces=HOTEL_PROVINCES) -> DataFrame:
    """Daily hotel guests, one column per province; conflicting cells are null and written as a report."""
    rd = read_raw(spark, root, "region_daily")
    cells = rd.groupBy("obs_date", "province").agg(F.count_distinct("hotel_guests_k").alias("_nd"),
                                                   F.max("hotel_guests_k").alias("_v"))
    write_table(cells.where(F.col("_nd") > 1).select("obs_date", "province", F.col("_nd").alias("distinct_values")),
                spark, "region_hotel_conflicts")
    val = F.when(F.col("_nd") <= 1, F.col("_v"))
    dates = rd.select("obs_date").distinct()
    piv = cells.groupBy("obs_date").agg(*[F.max(F.when(F.col("province") == p, val)).alias(f"hotel_{p.lower()}")
                                          for p in provinces])
    return dates.join(piv, "obs_date", "left").select("obs_date", *[f"hotel_{p.lower()}" for p in provinces])


def merged_sources(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                   daily: DataFrame | None = None) -> DataFrame:
    """Venue-day spine with each cleaned source left-joined, nothing filled."""
    d = daily if daily is not None else entrance(spark, root)
    sp = _spine(spark, root, start, end)
    wx = feeds.weather(spark, root).select(F.col("station_id").alias("weather_station_id"),
                                           F.col("obs_date").alias("cal_date"), "mean_temp_c", "precipitation_mm",
                                           "sunshine_hours")
    dis = feeds.disruptions(spark, root).select("venue_id", F.col("disruption_date").alias("cal_date"),
                                                "disruption_minutes", "disruption_count")
    rd = region_days(spark, root).select("province", F.col("obs_date").alias("cal_date"), "hotel_guests_k",
                                         "event_count")
    plan = PL.first_plan_per_day(plan_rows(spark, root)).select("venue_id", F.col("plan_date").alias("cal_date"),
                                                                "staffing_level")
    tot = d.select("venue_id", F.col("visit_date").alias("cal_date"), "total_visitors")
    return (sp.join(tot, ["venue_id", "cal_date"], "left")
            .join(wx, ["weather_station_id", "cal_date"], "left")
            .join(dis, ["venue_id", "cal_date"], "left")
            .join(rd, ["province", "cal_date"], "left")
            .join(plan, ["venue_id", "cal_date"], "left"))


def merge_sources_on_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every venue and date with each daily source left-joined and nothing filled."""
    m = merged_sources(spark, root)
    return m.select("venue_id", "cal_date", "total_visitors", "mean_temp_c", "precipitation_mm", "sunshine_hours",
                    "disruption_minutes", "disruption_count", "hotel_guests_k", "event_count", "staffing_level")


def open_days(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
              daily: DataFrame | None = None) -> DataFrame:
    """is_open per venue and date: attendance first, then the plan, then the weekday's usual state."""
    d = daily if daily is not None else entrance(spark, root)
    sp = _spine(spark, root, start, end).select("venue_id", "cal_date")
    tot = d.select("venue_id", F.col("visit_date").alias("cal_date"), "total_visitors")
    plan = PL.first_plan_per_day(plan_rows(spark, root)).select("venue_id", F.col("plan_date").alias("cal_date"),
                                                                F.col("is_open").alias("_given"))
    x = sp.join(tot, ["venue_id", "cal_date"], "left").join(plan, ["venue_id", "cal_date"], "left")
    t = F.col("total_visitors")
    known = F.when(t > 0, 1).when(t <= 0, 0).otherwise(F.col("_given"))
    x = x.withColumn("_k", known)
    habit = F.mode("_k", deterministic=True).over(Window.partitionBy("venue_id", F.weekday("cal_date")))
    return x.select("venue_id", "cal_date", F.coalesce("_k", habit, F.lit(1)).cast("int").alias("is_open"))


def impute_open_days(spark: SparkSession, root: str) -> DataFrame:
    """Whether each venue was open on each date, from attendance, the plan and weekday habits."""
    return open_days(spark, root)


def disruption_predictors(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                          provinces=DISRUPTION_PROVINCES, merged: DataFrame | None = None) -> DataFrame:
    m = merged if merged is not None else merged_sources(spark, root, start, end)
    hol = feeds.venue_holidays(spark, root, start, end).select("venue_id", "cal_date", "school_holiday",
                                                               "public_holiday")
    rd = region_days(spark, root).where(F.col("province").isin(*provinces)).groupBy(
        F.col("obs_date").alias("cal_date")).agg(
        *[F.max(F.when(F.col("province") == p, F.col("hotel_guests_k"))).alias(f"hotel_{p.lower()}") for p in provinces])
    return (m.join(hol, ["venue_id", "cal_date"], "left").join(rd, "cal_date", "left")
            .withColumn("weekday", F.weekday("cal_date")))


def imputed_disruptions(x: DataFrame, provinces=DISRUPTION_PROVINCES) -> DataFrame:
    preds = ["mean_temp_c", "precipitation_mm", "sunshine_hours", "weekday", "event_count", "school_holiday",
             "public_holiday"] + [f"hotel_{p.lower()}" for p in provinces]
    all_known = None
    for p in preds:
        c = F.col(p).isNotNull()
        all_known = c if all_known is None else (all_known & c)
    out = x
    for target in ("disruption_minutes", "disruption_count"):
        coefs = fit_ols(x, ["venue_id"], preds, target)
        fitted = out.join(coefs, "venue_id", "left")
        est = F.greatest(predict(coefs, preds), F.lit(0.0))
        out = fitted.withColumn(target, F.when(F.col(target).isNull() & all_known, est)
                                .otherwise(F.col(target).cast("double"))).drop(*coefs.columns[1:])
    return out


def regression_impute_disruptions(spark: SparkSession, root: str) -> DataFrame:
    """Missing daily disruption minutes and counts filled by a per-venue linear fit."""
    x = materialize(disruption_predictors(spark, root), spark, "disruption_predictors")
    out = imputed_disruptions(x)
    return out.select("venue_id", "cal_date", F.col("disruption_minutes").cast("double"),
                      F.col("disruption_count").cast("double"))


# Staffing features ------------------------------------------------------------------

def staffing_days(spark: SparkSession, root: str) -> DataFrame:
    """Trainable days with the good-weather flag of the venue's station and the any-holiday flag."""
    t = trainable_split(spark, root)
    v = read_raw(spark, root, "venues").select("venue_id", "weather_station_id")
    wx = feeds.weather(spark, root)
    gw = wx.select(F.col("station_id").alias("weather_station_id"), F.col("obs_date").alias("plan_date"),
                   weather_flags("mean_temp_c", "precipitation_mm")["good_weather"].alias("good_weather"),
                   "mean_temp_c", "precipitation_mm", "sunshine_hours")
    hol = feeds.staffing_interactions(spark, root).select("venue_id", F.col("cal_date").alias("plan_date"),
                                                          "any_holiday")
    return (t.join(v, "venue_id", "left").join(gw, ["weather_station_id", "plan_date"], "left")
            .join(hol, ["venue_id", "plan_date"], "left")
            .withColumn("good_weather", F.coalesce("good_weather", F.lit(0)))
            .withColumn("any_holiday", F.coalesce("any_holiday", F.lit(0))))


def staffing_rolling_flag_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of good-weather days and holidays among the previous 7 and 14 trainable days."""
    d = staffing_days(spark, root)
    cols = ST.rolling_share_columns({"good_weather_share": "good_weather", "holiday_share": "any_holiday"})
    order = ["good_weather_share_7", "good_weather_share_14", "holiday_share_7", "holiday_share_14"]
    return d.select("venue_id", "plan_date", *[cols[n].alias(n) for n in order])


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Weather features standardised with means and population deviations of each venue's training rows."""
    d = staffing_days(spark, root)
    feats = {"z_temp": "mean_temp_c", "z_precip": "precipitation_mm", "z_sun": "sunshine_hours"}
    w = Window.partitionBy("venue_id")
    cols = []
    for z, c in feats.items():
        tr = F.when(F.col("split") == "train", F.col(c))
        m = F.avg(tr).over(w)
        s = F.stddev_pop(tr).over(w)
        s = F.when(s == 0, F.lit(1.0)).otherwise(s)
        cols.append(((F.col(c) - m) / s).alias(z))
    return d.select("venue_id", "plan_date", "split", *cols)


def anova_scores(rows: DataFrame, features: list[str], label: str = "level_code", k: int = 20,
                 keys: tuple[str, ...] = ("venue_id",)) -> DataFrame:
    """One-way ANOVA F per group key and feature, and the top-k selection."""
    keys = list(keys)
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                                  for f in features]))
    long = rows.select(*keys, label, stacked.alias("s")).select(*keys, label, "s.feature", "s.x").where(
        F.col("x").isNotNull())
    g = long.groupBy(*keys, "feature", label).agg(F.count(F.lit(1)).alias("n_g"), F.avg("x").alias("m_g"),
                                                   (F.var_pop("x") * F.count(F.lit(1))).alias("ssw_g"))
    tot = long.groupBy(*keys, "feature").agg(F.avg("x").alias("grand_mean"), F.count(F.lit(1)).alias("n_total"))
    j = g.join(tot, keys + ["feature"])
    dev = F.col("m_g") - F.col("grand_mean")
    a = j.groupBy(*keys, "feature").agg(
        F.count(F.lit(1)).alias("groups"), F.first("n_total").alias("n_total"),
        F.sum(F.col("n_g") * dev * dev).alias("ssb"), F.sum("ssw_g").alias("ssw"))
    dfb, dfw = F.col("groups") - 1, F.col("n_total") - F.col("groups")
    f = F.when((F.col("groups") >= 2) & (dfw > 0) & (F.col("ssw") > 0),
               (F.col("ssb") / dfb) / (F.col("ssw") / dfw))
    scored = a.select(*keys, "feature", f.alias("f_score"))
    all_feats = rows.select(*keys).distinct().select(*keys, F.explode(F.array(*[F.lit(x) for x in features])).alias("feature"))
    scored = all_feats.join(scored, keys + ["feature"], "left")
    rk = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("f_score").desc_nulls_last(), "feature"))
    return scored.select(*keys, "feature", "f_score", (rk <= min(k, len(features))).alias("selected"))


def anova_feature_scores(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA F of candidate staffing features against the staffing level, with the top-k selection."""
    d = staffing_days(spark, root).where(F.col("split") == "train").withColumn("weekday", F.weekday("plan_date"))
    return anova_scores(d, ["mean_temp_c", "precipitation_mm", "sunshine_hours", "weekday", "any_holiday"])


STAFFING_DEFAULTS = {"level": 3, "stability_7": 0.7, "stability_14": 0.6, "weather": 0.3, "holiday": 0.1}


def _history_features(days: DataFrame) -> DataFrame:
    """Per trainable day, features of the windows ending at it (itself included)."""
    base = Window.partitionBy("venue_id").orderBy("plan_date")
    cols = []
    for w in (7, 14):
        fr = base.rowsBetween(1 - w, 0)
        full = F.count(F.lit(1)).over(fr) == w
        mode = F.mode("level_code", deterministic=True).over(fr)
        share = F.size(F.filter(F.collect_list("level_code").over(fr), lambda x: x == mode)) / F.lit(float(w))
        cols += [F.when(full, mode).alias(f"crew_mode_{w}"), F.when(full, share).alias(f"crew_stability_{w}"),
                 F.when(full, F.avg("good_weather").over(fr)).alias(f"good_weather_share_{w}"),
                 F.when(full, F.avg("any_holiday").over(fr)).alias(f"holiday_share_{w}")]
    wd = Window.partitionBy("venue_id", F.weekday("plan_date")).orderBy("plan_date").rowsBetween(
        Window.unboundedPreceding, 0)
    cols.append(F.avg(F.col("level_code").cast("double")).over(wd).alias("weekday_crew_avg"))
    return days.select("venue_id", "plan_date", "level_code", *cols)


@A.once_per_day
def staffing_recent(days: DataFrame, reqs: DataFrame) -> DataFrame:
    """Staffing-history features from the venue's latest trainable day before the request on its weekday.

    Each (venue, weekday) series of trainable days is laid on a weekly grid that
    carries the latest day's features forward, from the first to the last such
    day. The anchor of a request is then the grid entry at target_date - 7,
    clamped to the series' last date: an equi-join on (venue, date), which
    partitions on both keys and copes with a venue that holds most requests.
    """
    feats = _history_features(days)
    cols = [c for c in feats.columns if c not in ("venue_id", "plan_date")]
    wd = Window.partitionBy("venue_id", F.weekday("plan_date")).orderBy("plan_date")
    nxt = F.lead("plan_date").over(wd)
    carried = feats.select("venue_id", "plan_date", F.struct(*cols).alias("h"),
                           F.coalesce(F.date_sub(nxt, 7), F.col("plan_date")).alias("_upto"))
    grid = carried.select("venue_id", "h", F.explode(F.sequence("plan_date", "_upto", F.expr("INTERVAL 7 DAYS")))
                          .alias("anchor_key"))
    bounds = feats.groupBy("venue_id", F.weekday("plan_date").alias("wd")).agg(
        F.min("plan_date").alias("first_date"), F.max("plan_date").alias("last_date"))
    probe = F.date_sub("target_date", 7)
    r = (reqs.select("request_id", "venue_id", "target_date", F.weekday("target_date").alias("wd"))
         .join(bounds, ["venue_id", "wd"], "left")
         .select("request_id", "venue_id", F.when(probe >= F.col("first_date"), F.least(probe, F.col("last_date")))
                 .alias("anchor_key")))
    u = r.join(grid, ["venue_id", "anchor_key"], "left").select("request_id", F.col("h").alias("a"))
    D = STAFFING_DEFAULTS
    lvl = F.coalesce(F.col("a.level_code"), F.lit(D["level"])).cast("int")
    return u.select(
        "request_id", lvl.alias("crew_lag_1"), lvl.alias("crew_lag_7"), lvl.alias("crew_lag_14"),
        F.coalesce(F.col("a.crew_mode_7"), F.lit(D["level"])).cast("int").alias("crew_mode_7"),
        F.coalesce(F.col("a.crew_mode_14"), F.lit(D["level"])).cast("int").alias("crew_mode_14"),
        F.coalesce(F.col("a.crew_stability_7"), F.lit(D["stability_7"])).alias("crew_stability_7"),
        F.coalesce(F.col("a.crew_stability_14"), F.lit(D["stability_14"])).alias("crew_stability_14"),
        F.coalesce(F.col("a.good_weather_share_7"), F.lit(D["weather"])).alias("good_weather_share_7"),
        F.coalesce(F.col("a.good_weather_share_14"), F.lit(D["weather"])).alias("good_weather_share_14"),
        F.coalesce(F.col("a.holiday_share_7"), F.lit(D["holiday"])).alias("holiday_share_7"),
        F.coalesce(F.col("a.holiday_share_14"), F.lit(D["holiday"])).alias("holiday_share_14"),
        F.coalesce(F.col("a.weekday_crew_avg"), F.lit(float(D["level"]))).alias("weekday_crew_avg"))


def staffing_history_recent(spark: SparkSession, root: str) -> DataFrame:
    """Staffing-history features for each request from the venue's most recent same-weekday trainable day."""
    reqs = A.distinct_requests(read_raw(spark, root, "scenario_requests"))
    return staffing_recent(staffing_days(spark, root), reqs)


@A.once_per_day
def staffing_cohort(days: DataFrame, reqs: DataFrame) -> DataFrame:
    """Staffing-history features from a cohort of comparable earlier trainable days.

    Cohorts: same weekday and month (if at least 3 days), else same weekday (if at
    least 10), else same month. Requests join history on (venue, weekday) and
    (venue, month) once for each venue and date asked for.
    """
    r = reqs.select("request_id", "venue_id", "target_date", F.weekday("target_date").alias("wd"),
                    F.month("target_date").alias("m"))
    h = days.select("venue_id", "plan_date", F.col("level_code").cast("double").alias("c"), "good_weather",
                    "any_holiday", F.weekday("plan_date").alias("wd"), F.month("plan_date").alias("m"))
    by_wd = (r.join(h, ["venue_id", "wd"]).where(F.col("plan_date") < F.col("target_date"))
             .select("request_id", "c", "good_weather", "any_holiday",
                     F.when(h.m == r.m, F.array(F.lit("weekday_month"), F.lit("weekday"), F.lit("month")))
                     .otherwise(F.array(F.lit("weekday"))).alias("kinds")))
    by_m = (r.join(h, ["venue_id", "m"]).where((F.col("plan_date") < F.col("target_date")) & (h.wd != r.wd))
            .select("request_id", "c", "good_weather", "any_holiday", F.array(F.lit("month")).alias("kinds")))
    rows = by_wd.unionByName(by_m).select("*", F.explode("kinds").alias("cohort_kind"))
    agg = rows.groupBy("request_id", "cohort_kind").agg(
        F.count(F.lit(1)).alias("n"), F.avg("c").alias("mean"), F.stddev_samp("c").alias("std"),
        F.mode("c", deterministic=True).alias("mode"), F.avg("good_weather").alias("gw"),
        F.avg("any_holiday").alias("hol"))
    need = F.when(F.col("cohort_kind") == "weekday_month", 3).when(F.col("cohort_kind") == "weekday", 10).otherwise(1)
    prio = F.when(F.col("cohort_kind") == "weekday_month", 1).when(F.col("cohort_kind") == "weekday", 2).otherwise(3)
    ok = agg.where(F.col("n") >= need).withColumn("_p", prio)
    best = ok.withColumn("_rn", F.row_number().over(Window.partitionBy("request_id").orderBy("_p"))).where("_rn = 1")
    x = reqs.select("request_id").join(best, "request_id", "left")
    D = STAFFING_DEFAULTS
    has = F.col("cohort_kind").isNotNull()
    stab = F.lit(1.0) - F.coalesce(F.col("std"), F.lit(0.0)) / F.col("mean")
    return x.select(
        "request_id", "cohort_kind", F.coalesce("n", F.lit(0)).alias("cohort_days"),
        F.when(has, F.col("mean")).otherwise(float(D["level"])).alias("crew_lag"),
        F.when(has, F.col("mean")).otherwise(float(D["level"])).alias("weekday_crew_avg"),
        F.when(has, F.col("mode")).otherwise(D["level"]).cast("int").alias("crew_mode"),
        F.when(has, stab).otherwise(D["stability_7"]).alias("crew_stability"),
        F.when(has, F.col("gw")).otherwise(D["weather"]).alias("good_weather_share"),
        F.when(has, F.col("hol")).otherwise(D["holiday"]).alias("holiday_share"))


def staffing_history_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Staffing-history features for each request from comparable past days, used when history is stale."""
    reqs = A.distinct_requests(read_raw(spark, root, "scenario_requests"))
    return staffing_cohort(staffing_days(spark, root), reqs)
