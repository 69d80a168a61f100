"""Station weather: landed text to metric daily values, gap handling and weather flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.tickets import fill_date_gaps

FIELDS = {"tg": "mean_temp_c", "tx": "max_temp_c", "tn": "min_temp_c", "rh": "precipitation_mm", "sq": "sunshine_hours"}


def station_days(raw: DataFrame) -> DataFrame:
    """One row per station and valid date; fields as integers in tenths, a repeated day taking the largest value."""
    d = F.when(F.col("yyyymmdd").rlike("^[0-9]{8}$"), F.try_to_date(F.col("yyyymmdd"), "yyyyMMdd"))
    typed = raw.select("station_id", d.alias("obs_date"),
                       *[F.trim(F.col(f)).try_cast("int").alias(f) for f in FIELDS])
    return (typed.where(F.col("obs_date").isNotNull())
            .groupBy("station_id", "obs_date").agg(*[F.max(f).alias(f) for f in FIELDS]))


def daily_weather(raw: DataFrame) -> DataFrame:
    """Metric daily weather per station with no missing days; gaps and nulls become 0."""
    days = station_days(raw)
    filled = fill_date_gaps(days, ["station_id"], "obs_date", list(FIELDS), fill=None)
    return filled.select("station_id", "obs_date",
                         *[F.coalesce(F.col(f) / F.lit(10.0), F.lit(0.0)).alias(name) for f, name in FIELDS.items()])


def fill_forward_backward(df: DataFrame, keys: list[str], date_col: str, value: str, final=0.0) -> DataFrame:
    """Null -> latest earlier non-null, else next later non-null, else ``final``."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    fwd = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    bwd = F.first(value, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return df.withColumn(value, F.coalesce(F.col(value), fwd, bwd, F.lit(final)))


def interpolate_in_time(df: DataFrame, keys: list[str], date_col: str, value: str) -> DataFrame:
    """Straight-line interpolation in time between the nearest known values; ends stay null."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    known = F.when(F.col(value).isNotNull(), F.struct(F.unix_date(date_col).alias("d"), F.col(value).alias("v")))
    prev = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.first(known, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    x = df.select("*", prev.alias("_p"), nxt.alias("_n"))
    d = F.unix_date(date_col)
    interp = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * (d - F.col("_p.d")) / (F.col("_n.d") - F.col("_p.d"))
    return x.withColumn(value, F.coalesce(F.col(value), F.when(F.col("_p").isNotNull() & F.col("_n").isNotNull(), interp))
                        ).drop("_p", "_n")


FORECAST_SCHEMA = ("struct<forecast: struct<forecastday: array<struct<date: string, "
                   "day: struct<avgtemp_c: double, totalprecip_mm: double>>>>>")


def flatten_forecasts(raw: DataFrame) -> DataFrame:
    """One row per fetch and forecast day from landed forecast payloads; unreadable bodies give no rows."""
    one = raw.dropDuplicates(["fetch_id"])
    parsed = one.select("fetch_id", "station_id", "fetched_at",
                        F.from_json("body", FORECAST_SCHEMA, {"mode": "PERMISSIVE"}).alias("j"))
    days = parsed.select("fetch_id", "station_id", "fetched_at", F.explode("j.forecast.forecastday").alias("d"))
    return days.select("fetch_id", "station_id", "fetched_at", F.try_to_date(F.col("d.date"), "yyyy-MM-dd").alias("forecast_date"),
                       F.col("d.day.avgtemp_c").alias("avgtemp_c"), F.col("d.day.totalprecip_mm").alias("totalprecip_mm"))
