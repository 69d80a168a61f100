"""Holiday calendars from landed holiday records.

Calendars are dimension tables bounded by (countries or regions) x days in
the requested range, so joining them to venue-day tables can broadcast them.
Interval records are exploded to their days, clamped to the range, which turns
the interval join into an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.constants import FOREIGN_COUNTRIES, SCHOOL_REGIONS
from footfall.functions.calendar import weekday_name
from footfall.functions.parse import parse_iso_date


def _range(start: str, end: str):
    return F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """One row per holiday_id, named by its first name and region; copies of a record count once."""
    first_region = F.get("subdivisions", F.lit(0))
    flat = holidays.select(
        "holiday_id", "country", F.col("kind").alias("holiday_type"),
        F.coalesce(F.get("names", F.lit(0))["text"], F.lit("")).alias("holiday_name"),
        parse_iso_date("start_date").alias("start_date"), parse_iso_date("end_date").alias("end_date"),
        F.coalesce("nationwide", F.lit(False)).alias("nationwide"),
        F.coalesce(first_region["code"], F.lit("")).alias("subdivision_code"),
        F.coalesce(first_region["short_name"], F.lit("")).alias("subdivision_name"))
    return flat.groupBy("holiday_id").agg(F.min(F.struct(*flat.columns[1:])).alias("h")).select("holiday_id", "h.*")


def public_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct (country, holiday date): the start date of each Public record; end dates are ignored."""
    return (holidays.where(F.col("kind") == "Public")
            .select("country", parse_iso_date("start_date").alias("cal_date"))
            .where(F.col("cal_date").isNotNull()).distinct())


def public_holiday_flags(holidays: DataFrame, start: str, end: str) -> DataFrame:
    """One row per country present and date in range: is_public_holiday 0/1."""
    spine = holidays.select("country").distinct().select("country", F.explode(_range(start, end)).alias("cal_date"))
    dates = public_holiday_dates(holidays).withColumn("_h", F.lit(1))
    return (spine.join(dates, ["country", "cal_date"], "left")
            .select("country", "cal_date", F.coalesce("_h", F.lit(0)).alias("is_public_holiday")))


def school_periods(holidays: DataFrame) -> DataFrame:
    """NL school periods with valid, ordered bounds."""
    s, e = parse_iso_date("start_date"), parse_iso_date("end_date")
    return (holidays.where((F.col("country") == "NL") & (F.col("kind") == "School"))
            .select("holiday_id", s.alias("ps"), e.alias("pe"), "subdivisions")
            .where(F.col("ps").isNotNull() & F.col("pe").isNotNull() & (F.col("ps") <= F.col("pe"))))


def school_holiday_days(holidays: DataFrame, start: str, end: str, regions=SCHOOL_REGIONS) -> DataFrame:
    """Distinct (region_code, cal_date) inside an applicable school period, within the range."""
    p = school_periods(holidays)
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    p = p.where((F.col("pe") >= lo) & (F.col("ps") <= hi))
    all_regions = F.array(*[F.lit(r) for r in regions])
    codes = F.when(F.coalesce(F.size("subdivisions"), F.lit(0)) <= 0, all_regions).otherwise(
        F.transform("subdivisions", lambda s: s["code"]))
    days = F.sequence(F.greatest("ps", lo), F.least("pe", hi))
    return (p.select(F.explode(codes).alias("region_code"), days.alias("_d"))
            .where(F.col("region_code").isin(*regions))
            .select("region_code", F.explode("_d").alias("cal_date")).distinct())


def school_holiday_flags(holidays: DataFrame, start: str, end: str, regions=SCHOOL_REGIONS) -> DataFrame:
    """One row per region and date: school_holiday 0/1 and calendar attributes."""
    spine = (holidays.sparkSession.createDataFrame([(r,) for r in regions], "region_code string")
             .select("region_code", F.explode(_range(start, end)).alias("cal_date")))
    days = school_holiday_days(holidays, start, end, regions).withColumn("_h", F.lit(1))
    d = F.col("cal_date")
    return (spine.join(days, ["region_code", "cal_date"], "left")
            .select("region_code", "cal_date", F.coalesce("_h", F.lit(0)).alias("school_holiday"),
                    weekday_name(d).alias("day_name"), F.year(d).alias("year"), F.month(d).alias("month"),
                    (F.weekday(d) >= 5).cast("int").alias("is_weekend")))


def foreign_holiday_flags(holidays: DataFrame, start: str, end: str, countries=FOREIGN_COUNTRIES) -> DataFrame:
    """One row per date: a public-holiday flag per neighbouring country and their union (NL excluded)."""
    spark = holidays.sparkSession
    spine = spark.range(1).select(F.explode(_range(start, end)).alias("cal_date"))
    dates = public_holiday_dates(holidays).where(F.col("country").isin(*countries))
    flags = dates.groupBy("cal_date").agg(
        *[F.max((F.col("country") == c).cast("int")).alias(f"holiday_{c.lower()}") for c in countries])
    cols = [F.coalesce(F.col(f"holiday_{c.lower()}"), F.lit(0)).alias(f"holiday_{c.lower()}") for c in countries]
    out = spine.join(flags, "cal_date", "left").select("cal_date", *cols)
    return out.withColumn("holiday_all", F.greatest(*[F.col(f"holiday_{c.lower()}") for c in countries]))


def venue_holiday_flags(venues: DataFrame, holidays: DataFrame, start: str, end: str) -> DataFrame:
    """One row per venue and date with the eight holiday flags of the venue's calendars."""
    school = school_holiday_flags(holidays, start, end).select(
        "region_code", "cal_date", "school_holiday")
    public = (public_holiday_flags(holidays, start, end).where(F.col("country") == "NL")
              .select("cal_date", F.col("is_public_holiday").alias("public_holiday")))
    foreign = foreign_holiday_flags(holidays, start, end)
    spine = venues.select("venue_id", "region_code", F.explode(_range(start, end)).alias("cal_date"))
    # Calendars hold at most (regions or 1) x days-in-range rows: a size bound by construction.
    out = (spine.join(F.broadcast(school), ["region_code", "cal_date"], "left")
           .join(F.broadcast(public), "cal_date", "left")
           .join(F.broadcast(foreign), "cal_date", "left"))
    flags = ["school_holiday", "public_holiday", "holiday_de", "holiday_be", "holiday_fr", "holiday_it", "holiday_gb",
             "holiday_all"]
    return out.select("venue_id", "cal_date", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in flags])


HOLIDAY_FLAGS = ["school_holiday", "public_holiday", "holiday_de", "holiday_be", "holiday_fr", "holiday_it",
                 "holiday_gb", "holiday_all"]


def holiday_region_list(holidays: DataFrame) -> DataFrame:
    """Distinct NL school-holiday region codes with a short name and the number of periods listing them."""
    s = (holidays.where((F.col("country") == "NL") & (F.col("kind") == "School"))
         .select("holiday_id", F.explode("subdivisions").alias("s")))
    return s.groupBy(F.col("s.code").alias("code")).agg(
        F.min("s.short_name").alias("short_name"), F.count_distinct("holiday_id").alias("periods"))
