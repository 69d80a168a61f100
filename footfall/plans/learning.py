"""Demand and staffing models: feature tables, training, scoring and model reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.constants import DEFAULT_END, DEFAULT_START, STAFFING_CLASSES, STAFFING_MODEL_PROFILE, TARGETS
from footfall.functions.calendar import calendar_features, weather_flags
from footfall.operators import models as M
from footfall.operators.gaps import GapFiller
from footfall.operators.medians import exact_medians
from footfall.operators.series import lag_columns, same_weekday_columns, trailing_columns
from footfall.operators.evaluate import regression_report
from footfall.operators.store import exists, materialize, write_table
from footfall.operators.tickets import segments_long
from footfall.plans import feeds
from footfall.plans.modelling import anova_scores, staffing_days
from footfall.plans.tickets import entrance
from footfall.session import table_path
from footfall.sources.raw import read_raw

CALENDAR = ["year", "month", "weekday", "is_weekend", "is_monday", "is_friday", "is_saturday", "is_sunday",
            "is_summer", "season_winter", "season_spring", "season_summer"]
WEATHER = ["mean_temp_c", "precipitation_mm", "sunshine_hours", "good_weather", "bad_weather", "temp_mild", "temp_warm",
           "temp_hot", "rain_light", "rain_heavy"]
HOLIDAYS = ["total_holidays", "domestic_holiday_effect", "foreign_holiday_effect", "education_holiday_effect"]
LAGS = ["lag_1", "lag_7", "lag_14", "lag_28", "lastweek_sameday", "avg_4weeks_sameday"]
ROLLING = [f"rolling_{s}_{w}" for w in (7, 14, 30) for s in ("mean", "std")]
INDICATORS = ["hotel_occupancy_index", "tourism_season_strength", "venue_market_share", "monthly_expected_baseline"]
DEMAND_FEATURES = CALENDAR + WEATHER + HOLIDAYS + LAGS + ROLLING + INDICATORS

# Feature family of each demand feature, declared rather than guessed from names.
FAMILY = {**{f: "lag" for f in LAGS}, **{f: "rolling" for f in ROLLING},
          **{f: "season" for f in ("is_summer", "season_winter", "season_spring", "season_summer", "month")},
          **{f: "temperature" for f in ("mean_temp_c", "temp_mild", "temp_warm", "temp_hot")},
          **{f: "precipitation" for f in ("precipitation_mm", "rain_light", "rain_heavy")},
          **{f: "holiday" for f in HOLIDAYS},
          **{f: "status" for f in ("is_weekend", "is_monday", "is_friday", "is_saturday", "is_sunday")}}
FAMILY_NOTES = {
    "lag": "Recent attendance history drives this segment: keep the entrance feed current.",
    "rolling": "Recent attendance history drives this segment: keep the entrance feed current.",
    "season": "Seasonal patterns matter: plan for peak and shoulder months.",
    "holiday": "Holidays shift demand: watch school and public holiday calendars.",
    "temperature": "Temperature moves demand: use the weather forecast when planning.",
}
TARGET_NAMES = {c: n for n, c in TARGETS}


def demand_feature_table(spark: SparkSession, root: str, test_share: float = 0.2) -> DataFrame:
    """One row per venue, day and target with the target's history features and the day's features.

    Only earlier days feed a row's history features; the same day's counts of
    any segment or the total never appear as features.
    """
    d = materialize(entrance(spark, root), spark, "history")
    keys = ["venue_id", "segment"]
    seg_to_target = F.create_map(*[x for n, c in TARGETS for x in (F.lit(n), F.lit(c))])
    long = segments_long(d).withColumn("target", seg_to_target[F.col("segment")])
    hist = {**lag_columns("visitors", keys, "visit_date", [1, 7, 14, 28]),
            **same_weekday_columns("visitors", keys, "visit_date"),
            **trailing_columns("visitors", keys, "visit_date", [7, 14, 30])}
    cal = calendar_features("visit_date")
    long = long.select("venue_id", "visit_date", "target", F.col("visitors").cast("double").alias("actual"),
                       *[hist[c].cast("double").alias(c) for c in LAGS + ROLLING],
                       *[cal[c].cast("double").alias(c) for c in CALENDAR])
    n = F.count(F.lit(1)).over(Window.partitionBy("venue_id", "target"))
    rn = F.row_number().over(Window.partitionBy("venue_id", "target").orderBy("visit_date"))
    long = long.withColumn("split", F.when(rn <= F.floor(n * F.lit(1.0 - test_share)), "train").otherwise("test"))
    v = read_raw(spark, root, "venues").select("venue_id", "weather_station_id")
    wx = feeds.weather(spark, root)
    flags = weather_flags("mean_temp_c", "precipitation_mm")
    wx = wx.select(F.col("station_id").alias("weather_station_id"), F.col("obs_date").alias("visit_date"),
                   "mean_temp_c", "precipitation_mm", "sunshine_hours",
                   *[flags[c].cast("double").alias(c) for c in WEATHER[3:]])
    span = history_span(d)
    hol = feeds.holiday_effect_features(spark, root, *span).select(
        "venue_id", F.col("cal_date").alias("visit_date"), *[F.col(c).cast("double").alias(c) for c in HOLIDAYS])
    ind = feeds.indicator_features(spark, root, *span, carry_months=True).select(
        "venue_id", F.col("cal_date").alias("visit_date"), *INDICATORS)
    day = (d.select("venue_id", "visit_date").join(v, "venue_id", "left")
           .join(wx, ["weather_station_id", "visit_date"], "left")
           .join(hol, ["venue_id", "visit_date"], "left").join(ind, ["venue_id", "visit_date"], "left")
           .drop("weather_station_id"))
    return long.join(day, ["venue_id", "visit_date"], "left").select(
        "venue_id", "visit_date", "target", "split", "actual", *DEMAND_FEATURES)


def history_span(daily: DataFrame) -> tuple[str, str]:
    """First and last date of the daily table, the usual span at least, so that calendars cover all of it."""
    first, last = daily.agg(F.min("visit_date"), F.max("visit_date")).first()
    return min(DEFAULT_START, str(first or DEFAULT_START)), max(DEFAULT_END, str(last or DEFAULT_END))


def demand_gaps() -> GapFiller:
    """Fills gaps in demand features; missing history takes the median, since the next day would show it the day's own count."""
    return GapFiller(inputCols=DEMAND_FEATURES, constantCols=[*LAGS, *ROLLING], seriesCols=["venue_id", "target"], orderCol="visit_date")


def _models_path(spark, kind, root):
    """Models are kept per source folder, so models fitted on one data set never score another."""
    import hashlib
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return table_path(spark, f"models/{tag}/{kind}")


def _demand_training(spark, root):
    return materialize(demand_feature_table(spark, root), spark, "demand_features")


def _evaluate(scored: DataFrame) -> DataFrame:
    """rows, rmse, mae, r2 and the mae of predicting the training mean, per target and split."""
    tmean = scored.where(F.col("split") == "train").groupBy("target").agg(F.avg("actual").alias("_tm"))
    x = scored.join(tmean, "target")
    err = F.col("pred") - F.col("actual")
    g = x.groupBy("target", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"), (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(F.col("_tm") - F.col("actual"))).alias("baseline_mae"))
    return g.select("target", "split", "rows", "rmse", "mae",
                    F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"), "baseline_mae")


def fit_demand_models(spark: SparkSession, data: DataFrame, profile: str = "fast") -> dict:
    profiles = M.demand_profiles(profile)
    train = data.where(F.col("split") == "train")
    jobs = {t: (M.FilledRegressor(demand_gaps(), M.gbt_regressor(DEMAND_FEATURES, "actual", profiles[t])), train.where(F.col("target") == t))
            for _, t in TARGETS}
    return M.fit_parallel(jobs)


def score_with(models: dict, data: DataFrame) -> DataFrame:
    out = None
    for t, m in models.items():
        s = m.transform(data.where(F.col("target") == t)).select(
            "venue_id", "visit_date", "target", F.col("prediction").alias("pred"), "actual", "split")
        out = s if out is None else out.unionByName(s)
    return out


def train_demand_models(spark: SparkSession, root: str, profile: str = "fast") -> DataFrame:
    """Train one boosted-tree regressor per target on all venues' history, save them, report accuracy.

    The per-venue hold-out accuracy that forecast ranges use is saved next to the models.
    """
    data = _demand_training(spark, root)
    models = fit_demand_models(spark, data, profile)
    M.save_models(models, _models_path(spark, "demand", root))
    scored = materialize(score_with(models, data), spark, "demand_scored")
    regression_report(scored, ["venue_id", "target", "split"]).write.mode("overwrite").parquet(
        _models_path(spark, "demand_accuracy", root))
    return _evaluate(scored)


def demand_model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per venue, target and split: rows, RMSE, MAE and R² of the saved demand models."""
    path = _models_path(spark, "demand_accuracy", root)
    if not exists(spark, f"{path}/_SUCCESS"):
        train_demand_models(spark, root)
    return spark.read.parquet(path)


def _demand_models(spark, root, profile="fast"):
    path = _models_path(spark, "demand", root)
    if not exists(spark, _models_path(spark, "demand_accuracy", root) + "/_SUCCESS"):
        train_demand_models(spark, root, profile)
    return M.load_models([t for _, t in TARGETS], path)


def score_demand_history(spark: SparkSession, root: str) -> DataFrame:
    """Score every venue-day with the saved demand models; written as the prediction table."""
    models = _demand_models(spark, root)
    data = _demand_training(spark, root)
    return write_table(score_with(models, data), spark, "demand_predictions")


def cross_validated_metrics(spark: SparkSession, root: str, folds: int = 5, profile: str = "fast") -> DataFrame:
    """Time-ordered cross-validation of the total demand model: expanding training window, next block tested.

    Each fold fits its own gap filling, so later blocks never reach an earlier fold.
    """
    data = _demand_training(spark, root).where(F.col("target") == "total_visitors")
    dates = data.select("visit_date").distinct()
    # The distinct dates of the history form a small calendar table; one ordered pass assigns blocks.
    blocks = dates.select("visit_date", F.ntile(folds).over(Window.orderBy("visit_date")).alias("block"))
    x = materialize(data.join(blocks, "visit_date"), spark, "cv_rows")
    p = M.demand_profiles(profile)["total_visitors"]
    jobs = {k: (M.FilledRegressor(demand_gaps(), M.gbt_regressor(DEMAND_FEATURES, "actual", p)), x.where(F.col("block") < k)) for k in range(2, folds + 1)}
    models = M.fit_parallel(jobs)
    out = None
    for k, m in models.items():
        tr = x.where(F.col("block") < k)
        te = m.transform(x.where(F.col("block") <= k)).where(F.col("block") == k)
        tm = tr.agg(F.avg("actual")).first()[0]
        r = te.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae"),
                   F.avg(F.abs(F.lit(tm) - F.col("actual"))).alias("baseline_mae"))
        r = r.select(F.lit(k).alias("fold"), F.lit(tr.count()).cast("long").alias("train_rows"), "test_rows", "mae",
                     "baseline_mae")
        out = r if out is None else out.unionByName(r)
    return out


def _importance_table(spark, root) -> DataFrame:
    models = _demand_models(spark, root)
    rows = [(t, f, imp) for t, m in models.items() for f, imp in M.importances(m, DEMAND_FEATURES)]
    return spark.createDataFrame(rows, "target string, feature string, importance double")


def importance_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Demand models' feature importances summed by declared feature family."""
    imp = _importance_table(spark, root)
    fam = F.create_map(*[x for k, v in FAMILY.items() for x in (F.lit(k), F.lit(v))])
    return (imp.withColumn("family", F.coalesce(fam[F.col("feature")], F.lit("other")))
            .groupBy("target", "family").agg(F.sum("importance").alias("importance")))


def top_feature_importances(spark: SparkSession, root: str, top_n: int = 15) -> DataFrame:
    """The most important features of each fitted demand model and of the staffing model."""
    imp = _importance_table(spark, root).withColumnRenamed("target", "model")
    st = _staffing_importances(spark, root)
    allimp = imp.unionByName(st)
    rk = F.row_number().over(Window.partitionBy("model").orderBy(F.col("importance").desc(), "feature"))
    return allimp.withColumn("rank", rk).where(F.col("rank") <= top_n).select("model", "rank", "feature", "importance")


def segment_insights(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: top five features, top three families and a fixed note for notable families among them."""
    imp = _importance_table(spark, root)
    fam = F.create_map(*[x for k, v in FAMILY.items() for x in (F.lit(k), F.lit(v))])
    notes = F.create_map(*[x for k, v in FAMILY_NOTES.items() for x in (F.lit(k), F.lit(v))])
    names = F.create_map(*[x for k, v in TARGET_NAMES.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("target").orderBy(F.col("importance").desc(), "feature")
    top = (imp.withColumn("rk", F.row_number().over(w)).where("rk <= 5").groupBy("target")
           .agg(F.sort_array(F.collect_list(F.struct("rk", "feature"))).alias("_f")))
    fams = (imp.withColumn("family", F.coalesce(fam[F.col("feature")], F.lit("other")))
            .groupBy("target", "family").agg(F.sum("importance").alias("s"))
            .withColumn("rk", F.row_number().over(Window.partitionBy("target").orderBy(F.col("s").desc(), "family")))
            .where("rk <= 3").groupBy("target").agg(F.sort_array(F.collect_list(F.struct("rk", "family"))).alias("_g")))
    x = top.join(fams, "target")
    fam_list = F.transform("_g", lambda s: s["family"])
    return x.select(names[F.col("target")].alias("segment"),
                    F.transform("_f", lambda s: s["feature"]).alias("top_features"), fam_list.alias("top_families"),
                    F.array_distinct(F.filter(F.transform(fam_list, lambda f: notes[f]), lambda n: n.isNotNull()))
                    .alias("notes"))


# Staffing model ---------------------------------------------------------------------

STAFFING_CALENDAR = CALENDAR + ["day_of_year"]
#: Demand forecasts of the day, and what is known of its events and season.
OUTLOOK = [f"{c}_pred" for _, c in TARGETS] + ["has_event", "hotel_occupancy_index", "peak_season_flag"]
STAFFING_FEATURES = [*STAFFING_CALENDAR, *OUTLOOK, "good_weather", "bad_weather",
                     "temp_mild", "temp_warm", "temp_hot", "rain_light", "rain_heavy", "mean_temp_c",
                     "precipitation_mm", "sunshine_hours", "any_holiday", "weekend_holiday", "crew_lag_1",
                     "crew_lag_7", "crew_lag_14", "crew_size_last_week", "crew_mode_7", "crew_stability_7",
                     "crew_mode_14", "crew_stability_14", "good_weather_share_7", "good_weather_share_14",
                     "holiday_share_7", "holiday_share_14", "weekday_crew_avg"]


def staffing_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per trainable day: calendar, weather, holiday, event, season, demand forecast and staffing-history features.

    Missing values take the median of the training days.
    """
    x = materialize(staffing_feature_table(spark, root), spark, "staffing_features")
    return x.fillna(staffing_fill_values(x))


def staffing_fill_values(features: DataFrame) -> dict[str, float]:
    """Median of each staffing feature over the training days, 0 for one without any value."""
    medians = exact_medians(features.where("split = 'train'"), STAFFING_FEATURES)
    return {c: float(medians[c] or 0.0) for c in STAFFING_FEATURES}


def peak_seasons(spark: SparkSession, root: str) -> DataFrame:
    """(venue_id, month, peak_season_flag) from the venue's province."""
    ranks = feeds.month_tourism_rank(spark, root).select("province", "month", "peak_season_flag")
    return read_raw(spark, root, "venues").select("venue_id", "province").join(ranks, "province").drop("province")


def staffing_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The staffing features of every trainable day, before gaps are filled."""
    from footfall.operators import staffing as ST
    from footfall.plans.forecasts import attach_demand_predictions
    known = (attach_demand_predictions(spark, root).select("venue_id", F.col("visit_date").alias("plan_date"), *OUTLOOK[:len(TARGETS)])
             .join(feeds.indicator_features(spark, root).select("venue_id", F.col("cal_date").alias("plan_date"), "hotel_occupancy_index"),
                   ["venue_id", "plan_date"], "full"))
    d = (staffing_days(spark, root).join(known, ["venue_id", "plan_date"], "left").withColumn("_month", F.month("plan_date"))
         .join(peak_seasons(spark, root).withColumnRenamed("month", "_month"), ["venue_id", "_month"], "left"))
    cal = calendar_features("plan_date")
    flags = weather_flags("mean_temp_c", "precipitation_mm")
    hist = {**ST.staffing_lag_columns(), **ST.rolling_mode_stability_columns(),
            **ST.rolling_share_columns({"good_weather_share": "good_weather", "holiday_share": "any_holiday"})}
    x = d.select("venue_id", "plan_date", "split", "level_code",
                 *[cal[c].cast("double").alias(c) for c in STAFFING_CALENDAR], *[F.col(c).cast("double").alias(c) for c in OUTLOOK],
                 *[flags[c].cast("double").alias(c) for c in
                   ("bad_weather", "temp_mild", "temp_warm", "temp_hot", "rain_light", "rain_heavy")],
                 F.col("good_weather").cast("double").alias("good_weather"),
                 "mean_temp_c", "precipitation_mm", "sunshine_hours", F.col("any_holiday").cast("double").alias("any_holiday"),
                 (cal["is_weekend"] * F.col("any_holiday")).cast("double").alias("weekend_holiday"),
                 *[hist[c].cast("double").alias(c) for c in ("crew_lag_1", "crew_lag_7", "crew_lag_14", "crew_size_last_week",
                                                             "crew_mode_7", "crew_stability_7", "crew_mode_14",
                                                             "crew_stability_14", "good_weather_share_7",
                                                             "good_weather_share_14", "holiday_share_7", "holiday_share_14")],
                 ST.weekday_expanding_mean().alias("weekday_crew_avg"))
    return x.select("venue_id", "plan_date", "split", "level_code", *[F.col(c).cast("double").alias(c) for c in STAFFING_FEATURES])


def _standardize(x: DataFrame, feats: list[str]):
    stats = x.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"m_{c}") for c in feats], *[F.stddev_pop(c).alias(f"s_{c}") for c in feats]).first()
    scaler = {c: (float(stats[f"m_{c}"] or 0.0), float(stats[f"s_{c}"] or 0.0) or 1.0) for c in feats}
    return x.select(*[c for c in x.columns if c not in feats],
                    *[((F.col(c) - m) / s).alias(c) for c, (m, s) in scaler.items()]), scaler


def train_staffing(spark: SparkSession, root: str, k: int = 20):
    """Fit and save one boosted classifier per staffing level, with the scaler, the fills and the selected features."""
    x = materialize(staffing_feature_table(spark, root), spark, "staffing_features")
    fills = staffing_fill_values(x)
    z, scaler = _standardize(x.fillna(fills), STAFFING_FEATURES)
    scores = anova_scores(z.where(F.col("split") == "train").withColumn("_all", F.lit(1)), STAFFING_FEATURES,
                          k=k, keys=("_all",))
    selected = [r["feature"] for r in scores.where("selected").select("feature").collect()]
    classes = [c for c in range(2, 7)]
    # A few thousand short rows: one small partition for every 50,000 keeps the many boosting rounds short.
    train = z.where(F.col("split") == "train").select("level_code", *selected)
    train = train.coalesce(1 + train.count() // 50_000).cache()
    models = M.fit_one_vs_rest(train, selected, "level_code", classes, STAFFING_MODEL_PROFILE)
    train.unpersist()
    path = _models_path(spark, "staffing", root)
    M.save_models({f"class_{c}": m for c, m in models.items()}, path)
    M.save_json(spark, {"classes": classes, "scaler": scaler, "selected": selected, "fills": fills}, f"{path}/meta")
    return models, scaler, selected, z


def _score_staffing(models, z):
    names = {2: "prob_a_min", 3: "prob_a", 4: "prob_b", 5: "prob_c", 6: "prob_d"}
    s = M.score_one_vs_rest(models, z, names)
    probs = F.array(*[F.struct(F.col(names[c]).alias("p"), F.lit(-c).alias("neg"), F.lit(c).alias("c"))
                      for c in sorted(names)])
    best = F.array_max(probs)
    from footfall.functions.parse import level_name
    return s.select("venue_id", "plan_date", "split", "level_code", level_name(best["c"]).alias("predicted_crew_size"),
                    best["p"].alias("prediction_confidence"), best["c"].alias("pred_code"),
                    *[names[c] for c in sorted(names)])


def train_staffing_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the multiclass staffing classifier and report accuracy against the majority class."""
    models, _, _, z = train_staffing(spark, root)
    s = _score_staffing(models, z)
    maj = (z.where(F.col("split") == "train").groupBy("level_code").count()
           .orderBy(F.col("count").desc(), "level_code").first()["level_code"])
    acc = s.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                 F.avg((F.col("pred_code") == F.col("level_code")).cast("double")).alias("accuracy"),
                                 F.avg((F.col("level_code") == F.lit(maj)).cast("double")).alias("majority_accuracy"))
    from footfall.operators.evaluate import classification_report
    rep = classification_report(s.select("split", F.col("level_code").cast("string").alias("a"),
                                         F.col("pred_code").cast("string").alias("p")), ["split"], "a", "p")
    f1 = rep.where(F.col("label") == "macro avg").select("split", F.col("f1").alias("macro_f1"))
    return acc.join(f1, "split").select("split", "rows", "accuracy", "macro_f1", "majority_accuracy")


def _staffing_importances(spark, root) -> DataFrame:
    path = _models_path(spark, "staffing", root)
    if not exists(spark, f"{path}/meta/_SUCCESS"):
        train_staffing(spark, root)
    meta = M.load_json(spark, f"{path}/meta")
    models = M.load_models([f"class_{c}" for c in meta["classes"]], path)
    totals: dict[str, float] = {}
    for m in models.values():
        for f, v in M.importances(m, meta["selected"]):
            totals[f] = totals.get(f, 0.0) + v / len(models)
    return spark.createDataFrame([("staffing", f, v) for f, v in totals.items()],
                                 "model string, feature string, importance double")


def score_staffing_levels(spark: SparkSession, root: str) -> DataFrame:
    """Staffing level, confidence and class probabilities for every trainable day; written."""
    path = _models_path(spark, "staffing", root)
    x = materialize(staffing_feature_matrix(spark, root), spark, "staffing_features")
    if exists(spark, f"{path}/meta/_SUCCESS"):
        meta = M.load_json(spark, f"{path}/meta")
        models = {c: m for c, m in zip(meta["classes"], M.load_models([f"class_{c}" for c in meta["classes"]], path).values())}
    else:
        models, scaler, selected, _ = train_staffing(spark, root)
        meta = {"scaler": scaler}
    z = x.select(*[c for c in x.columns if c not in meta["scaler"]],
                 *[((F.col(c) - m) / s).alias(c) for c, (m, s) in meta["scaler"].items()])
    s = _score_staffing(models, z)
    out = s.select("venue_id", "plan_date", "predicted_crew_size", "prediction_confidence",
                   *[p for _, p in STAFFING_CLASSES])
    return write_table(out, spark, "staffing_predictions")
