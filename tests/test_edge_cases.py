"""Hand-computed cases on small built rows for the core expressions and operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.functions.calendar import weather_flags, weekday_factor
from footfall.functions.parse import parse_count, scrub_number, text_date, text_hour, valid_timestamp_text
from footfall.operators import indicators as IND
from footfall.operators.weather import fill_forward_backward, interpolate_in_time

D = dt.date


def test_opening_hours_keep_ten_to_just_before_six(spark):
    df = spark.createDataFrame([("2024-01-01 09:59:59",), ("2024-01-01 10:00:00",), ("2024-01-01 17:59:59",),
                                ("2024-01-01 18:00:00",), ("-",), (None,), ("2023-02-30 11:00:00",)], "t string")
    kept = [r["t"] for r in df.where(valid_timestamp_text("t") & text_hour("t").between(10, 17)).collect()]
    assert kept == ["2024-01-01 10:00:00", "2024-01-01 17:59:59"]


def test_scan_times_follow_their_format_strictly(spark):
    # Made up for the test: times that other readers would take for valid, and years of more than four digits.
    texts = ["2024-02-29 17:00:00", "2023-02-29 17:00:00", "2024-1-2 03:04:05", "2024-01-02 24:00:00", "2024-01-02 10:00:5Z", "2024-01-02T10:00:00",
             "2024-01-02 10:00:00 ", "2024-01-02 10:00:00\n", "2024-01-02 10:00:00.5", "+12345-01-01 10:00:00", "-0001-01-01 10:00:00", "-", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    strict = F.try_to_timestamp("t", F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    rows = df.select("t", valid_timestamp_text("t").alias("valid"), strict.alias("strict")).collect()
    assert [(r.t, r.valid) for r in rows] == [(r.t, r.strict) for r in rows]
    plan = df.limit(1).select(text_date("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan.lower()  # the format's parser is slow, and every scan has a date


def test_scrub_number(spark):
    df = spark.createDataFrame([("12 min",), ("-3",), ("1.2.3",), (None,), ("12,5",), ("n/a",)], "d string")
    assert [r[0] for r in df.select(scrub_number("d")).collect()] == [12.0, -3.0, 0.0, 0.0, 125.0, 0.0]


def test_count_cells(spark):
    df = spark.createDataFrame([(" 12 ",), ("7.0",), ("n.v.t.",), (None,)], "c string")
    assert [r[0] for r in df.select(parse_count("c")).collect()] == [12.0, 7.0, None, None]


def test_weather_flags_and_right_closed_bands(spark):
    rows = [(15.0, 0.0), (15.1, 0.9), (10.0, 5.0), (None, 6.0), (5.0, 0.1), (25.0, 5.1), (25.1, 0.2)]
    df = spark.createDataFrame(rows, "t double, r double")
    fl = weather_flags("t", "r")
    got = [tuple(r) for r in df.select(*[fl[k] for k in ("good_weather", "bad_weather", "temp_mild", "temp_warm",
                                                        "temp_hot", "rain_light", "rain_heavy")]).collect()]
    assert got == [(0, 0, 1, 0, 0, 0, 0), (1, 0, 0, 1, 0, 1, 0), (0, 0, 1, 0, 0, 1, 0), (0, 1, 0, 0, 0, 0, 1),
                   (0, 1, 0, 0, 0, 0, 0), (0, 1, 0, 1, 0, 0, 1), (1, 0, 0, 0, 1, 1, 0)]


def test_fill_forward_then_backward(spark):
    df = spark.createDataFrame([(1, D(2024, 1, d), v) for d, v in zip(range(1, 6), [None, 2.0, None, 5.0, None])]
                               + [(2, D(2024, 1, 1), None)], "s int, d date, v double")
    out = {(r["s"], r["d"].day): r["v"] for r in fill_forward_backward(df, ["s"], "d", "v").collect()}
    assert [out[(1, d)] for d in range(1, 6)] == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert out[(2, 1)] == 0.0


def test_interpolation_in_time(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), None), (1, D(2024, 1, 2), 10.0), (1, D(2024, 1, 3), None),
                                (1, D(2024, 1, 5), 20.0), (1, D(2024, 1, 6), None)], "s int, d date, v double")
    out = {r["d"].day: r["v"] for r in interpolate_in_time(df, ["s"], "d", "v").collect()}
    assert out == {1: None, 2: 10.0, 3: pytest.approx(13.333333333), 5: 20.0, 6: None}


def _long(spark, rows):
    return spark.createDataFrame(rows, "indicator string, province string, year int, month int, value double")


def test_season_strength_counts_lower_years(spark):
    rows = [("hotel_guests", "P", y, 7, v) for y, v in ((2021, 10.0), (2022, 20.0), (2023, 30.0))]
    out = {r["year"]: r["tourism_season_strength"] for r in IND.hotel_season_indices(_long(spark, rows))
           .where("month = 7").collect()}
    assert out[2021] == 0.0 and out[2022] == pytest.approx(100 / 3) and out[2023] == pytest.approx(200 / 3)


def test_momentum_compares_two_months_back(spark):
    rows = [("hotel_guests", "P", 2024, m, v) for m, v in ((1, 100.0), (2, 120.0), (3, 150.0))]
    out = {r["month"]: r["momentum"] for r in IND.growth_momentum(_long(spark, rows)).collect()}
    assert out == {1: None, 2: None, 3: 50.0}


def test_expected_baseline_saturday(spark):
    rows = [("venue_visits", "P", 2024, 8, 3100.0)]
    out = IND.expected_baseline(_long(spark, rows), "2024-08-03", "2024-08-03").first()
    assert out["monthly_expected_baseline"] == pytest.approx(125.0)
    assert spark.range(1).select(weekday_factor(F.lit(D(2024, 8, 3)))).first()[0] == 1.25
