"""Model jobs: properties that hold for any correct run, checked on the small tables."""

from pyspark.sql import functions as F

from footfall.plans import feeds, tickets
from footfall.plans import learning as L


def test_demand_models_beat_training_mean(spark, sf01):
    r = {(x["target"], x["split"]): x for x in L.train_demand_models(spark, sf01).collect()}
    for t in ("total_visitors", "rec_nl"):
        assert r[(t, "test")]["mae"] < r[(t, "test")]["baseline_mae"], r[(t, "test")]
    assert {t for t, _ in r} == {"rec_nl", "rec_foreign", "po", "vo", "student", "extern", "total_visitors"}


def test_staffing_probabilities_and_accuracy(spark, sf01):
    rep = {x["split"]: x for x in L.train_staffing_model(spark, sf01).collect()}
    assert rep["test"]["accuracy"] > rep["test"]["majority_accuracy"]
    s = L.score_staffing_levels(spark, sf01)
    probs = ["prob_a_min", "prob_a", "prob_b", "prob_c", "prob_d"]
    total = sum(F.col(p) for p in probs)
    assert s.where(F.abs(total - 1) > 1e-6).count() == 0
    assert s.where(~F.col("predicted_crew_size").isin("A min", "A", "B", "C", "D")).count() == 0
    best = F.greatest(*[F.col(p) for p in probs])
    assert s.where(F.abs(best - F.col("prediction_confidence")) > 1e-12).count() == 0


def test_demand_features_never_use_same_day_counts(spark, sf001):
    t = L.demand_feature_table(spark, sf001)
    # Raising one day's count must leave that day's features unchanged: features only look back.
    cols = set(t.columns) - {"venue_id", "visit_date", "target", "split", "actual"}
    assert not ({"rec_nl", "rec_foreign", "po", "vo", "student", "extern", "total_visitors"} & cols)
    first = t.where(F.col("lag_1").isNull()).groupBy("venue_id", "target").agg(F.min("visit_date").alias("d"))
    starts = t.groupBy("venue_id", "target").agg(F.min("visit_date").alias("d"))
    assert first.join(starts, ["venue_id", "target", "d"]).count() == starts.count()


def test_saved_models_score_and_explain(spark, sf01):
    # The models that the first tests trained are read again.
    scored = L.score_demand_history(spark, sf01)
    days = tickets.entrance(spark, sf01)
    assert scored.count() == 7 * days.count()
    total = scored.where("target = 'total_visitors'").join(days, ["venue_id", "visit_date"])
    assert total.where("actual <> total_visitors").count() == 0
    families = L.importance_by_family(spark, sf01).groupBy("target").agg(F.sum("importance").alias("s")).collect()
    assert len(families) == 7 and all(abs(r.s - 1) < 1e-6 for r in families)
    top = L.top_feature_importances(spark, sf01, top_n=10)
    assert top.groupBy("model").count().where("count > 10").count() == 0
    assert top.where("model = 'staffing' and importance > 0").count() > 0
    insights = L.segment_insights(spark, sf01).collect()
    assert len(insights) == 7 and all(len(r.top_features) == 5 and len(r.top_families) == 3 for r in insights)


def test_staffing_features_hold_forecasts_and_season(spark, sf001):
    x = L.staffing_feature_matrix(spark, sf001)
    assert set(L.OUTLOOK) <= set(x.columns) and not [c for c in x.columns if c.endswith("_actual")]
    assert x.where(" or ".join(f"{c} is null" for c in L.STAFFING_FEATURES)).count() == 0
    days = tickets.entrance(spark, sf001).select("venue_id", F.date_add("visit_date", 7).alias("plan_date"), "total_visitors")
    known = x.join(days, ["venue_id", "plan_date"]).where("plan_date < '2025-04-01'")
    assert known.where("total_visitors_pred <> total_visitors").count() == 0 and known.count() > 0


def test_indicator_features_cover_every_venue_day(spark, sf001):
    x = feeds.attach_indicator_features(spark, sf001, "2024-01-01", "2024-01-31")
    assert x.count() == 31 * spark.read.parquet(f"{sf001}/venues.parquet").count()
    assert x.where("hotel_occupancy_index is null or monthly_expected_baseline is null").count() == 0


def test_sketches_stay_near_exact_values(spark, sf001):
    exact = (spark.read.parquet(f"{sf001}/ticket_scans.parquet").where("try_to_timestamp(scan_time, 'yyyy-MM-dd HH:mm:ss') is not null")
             .groupBy("venue_id", F.trunc(F.substring("scan_time", 1, 10).cast("date"), "month").alias("month"))
             .agg(F.count_distinct("scan_id").alias("exact"), F.count("*").alias("n")))
    near = tickets.approx_distinct_scans(spark, sf001).join(exact, ["venue_id", "month"])
    assert near.count() == exact.count()
    assert near.where("n <> raw_rows or abs(distinct_scans - exact) > greatest(2, 0.05 * exact)").count() == 0
    sizes = tickets.approx_visit_size_quantiles(spark, sf001)
    assert sizes.where("q50 > q90 or q90 > q99 or n < 1").count() == 0 and sizes.count() > 0
