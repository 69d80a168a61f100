"""Jobs over the supporting feeds: rail incidents, station weather, holidays and monthly indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.constants import DEFAULT_END, DEFAULT_START
from footfall.functions.calendar import weather_flags
from footfall.operators import holidays as HO
from footfall.operators import incidents as INC
from footfall.operators import indicators as IND
from footfall.operators import weather as WX
from footfall.operators.store import write_table
from footfall.sources.raw import read_raw


# Rail incidents ---------------------------------------------------------------

def incidents(spark: SparkSession, root: str) -> DataFrame:
    return INC.clean_incidents(read_raw(spark, root, "rail_incidents"))


def ingest_rail_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Read incident lines leniently, clean durations and start dates, and write the incident table."""
    return write_table(incidents(spark, root).select(*INC.INCIDENT_COLUMNS), spark, "incidents")


#: Columns of landed rail-incident files.
INCIDENT_FILE = ("incident_id bigint, station_codes string, cause_en string, cause_group string, start_time string, "
                 "end_time string, duration_minutes string")


def disruptions(spark: SparkSession, root: str) -> DataFrame:
    return INC.venue_daily_disruptions(incidents(spark, root), read_raw(spark, root, "venues"))


def venue_disruptions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rail-disruption minutes and incident counts at each venue's station; written."""
    return write_table(disruptions(spark, root), spark, "venue_disruptions")


# Station weather --------------------------------------------------------------

def weather(spark: SparkSession, root: str) -> DataFrame:
    return WX.daily_weather(read_raw(spark, root, "station_weather"))


def ingest_station_weather(spark: SparkSession, root: str) -> DataFrame:
    """Metric daily weather per station with no missing days; written as the weather table."""
    return write_table(weather(spark, root), spark, "weather")


def _mean_temp_days(spark, root):
    d = WX.station_days(read_raw(spark, root, "station_weather"))
    return d.select("station_id", "obs_date", (F.col("tg") / F.lit(10.0)).alias("mean_temp_c"))


def fill_forward_backward(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in each station's daily mean temperature filled forward, then backward, then with 0."""
    return WX.fill_forward_backward(_mean_temp_days(spark, root), ["station_id"], "obs_date", "mean_temp_c")


def interpolate_weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing station temperatures by straight-line interpolation between the nearest known days."""
    from footfall.operators.tickets import fill_date_gaps
    d = fill_date_gaps(_mean_temp_days(spark, root), ["station_id"], "obs_date", ["mean_temp_c"], fill=None)
    return WX.interpolate_in_time(d, ["station_id"], "obs_date", "mean_temp_c")


def weather_flags_bins(spark: SparkSession, root: str) -> DataFrame:
    """Good/bad weather flags and temperature and rain bands per station and day."""
    w = weather(spark, root)
    flags = weather_flags("mean_temp_c", "precipitation_mm")
    return w.select("station_id", "obs_date", *[c.alias(n) for n, c in flags.items()])


# Holidays ---------------------------------------------------------------------

def public_holiday_flags(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Daily public-holiday flag per country."""
    return HO.public_holiday_flags(read_raw(spark, root, "holiday_periods"), start, end)


def school_holiday_flags(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Daily school-holiday flag per school region, with calendar attributes."""
    return HO.school_holiday_flags(read_raw(spark, root, "holiday_periods"), start, end)


def foreign_holiday_flags(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Daily public-holiday flags of five neighbouring countries and their union."""
    return HO.foreign_holiday_flags(read_raw(spark, root, "holiday_periods"), start, end)


def ingest_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per holiday record with name, type, dates, region and nationwide flag; written as the holiday calendar."""
    return write_table(HO.holiday_calendar(read_raw(spark, root, "holiday_periods")), spark, "holiday_calendar")


def holiday_region_list(spark: SparkSession, root: str) -> DataFrame:
    """School-holiday regions found in the calendar."""
    return HO.holiday_region_list(read_raw(spark, root, "holiday_periods"))


def venue_holidays(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return HO.venue_holiday_flags(read_raw(spark, root, "venues"), read_raw(spark, root, "holiday_periods"), start, end)


def holiday_density(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Share of holiday days in the week, fortnight and month ending on each date, per venue."""
    h = venue_holidays(spark, root, start, end)
    is_h = F.greatest("school_holiday", "public_holiday")
    x = h.select("venue_id", "cal_date", is_h.alias("is_holiday"))
    base = Window.partitionBy("venue_id").orderBy("cal_date")
    cols = []
    for w in (7, 14, 30):
        fr = base.rowsBetween(1 - w, 0)
        cols.append(F.when(F.count(F.lit(1)).over(fr) == w, F.avg("is_holiday").over(fr)).alias(f"holiday_density_{w}"))
    return x.select("venue_id", "cal_date", "is_holiday", *cols)


def holiday_effect_features(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Holiday counts and domestic, foreign and education holiday effects per venue and day."""
    h = venue_holidays(spark, root, start, end)
    total = sum((F.col(c) for c in HO.HOLIDAY_FLAGS), F.lit(0))
    return h.select("venue_id", "cal_date", total.cast("int").alias("total_holidays"),
                    F.col("public_holiday").cast("int").alias("domestic_holiday_effect"),
                    (total - F.col("public_holiday")).cast("int").alias("foreign_holiday_effect"),
                    (F.lit(2) * F.col("school_holiday") + total).cast("int").alias("education_holiday_effect"))


def staffing_interactions(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Any-holiday flag and weekend-holiday interaction per venue and day."""
    h = venue_holidays(spark, root, start, end)
    anyh = F.greatest(*[F.col(c) for c in HO.HOLIDAY_FLAGS])
    wk = (F.weekday("cal_date") >= 5).cast("int")
    return h.select("venue_id", "cal_date", anyh.cast("int").alias("any_holiday"), wk.alias("is_weekend"),
                    (wk * anyh).cast("int").alias("weekend_holiday"))


# Monthly indicators -----------------------------------------------------------

def indicators_long(spark: SparkSession, root: str) -> DataFrame:
    return IND.unpivot_monthly(read_raw(spark, root, "monthly_figures"))


def ingest_monthly_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Unpivot the monthly indicator sheets into a long table; written."""
    return write_table(indicators_long(spark, root), spark, "monthly_indicators")


def hotel_season_indices(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hotel occupancy index, season strength, seasonal multiplier and tourism pressure per province."""
    return IND.hotel_season_indices(indicators_long(spark, root))


def business_cultural_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Monthly business, cultural and competitor ratios per province."""
    return IND.business_cultural_ratios(indicators_long(spark, root))


def month_tourism_rank(spark: SparkSession, root: str) -> DataFrame:
    """The twelve months ranked by mean hotel guests per province, with peak and shoulder flags."""
    return IND.month_tourism_rank(indicators_long(spark, root))


def indicator_growth_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year growth and two-month momentum of every indicator."""
    return IND.growth_momentum(indicators_long(spark, root))


def monthly_expected_baseline(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Expected daily venue visits per province from the monthly venue indicator and a weekday factor."""
    return IND.expected_baseline(indicators_long(spark, root), start, end)


def indicator_features(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                       carry_months: bool = False) -> DataFrame:
    """Monthly tourism features on every venue-day, carrying the last known value forward, else 0."""
    long = indicators_long(spark, root)
    venues = read_raw(spark, root, "venues").select("venue_id", "province")
    spine = venues.select("venue_id", "province",
                          F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("cal_date"))
    hs = IND.hotel_season_indices(long).select("province", "year", "month", "hotel_occupancy_index",
                                               "tourism_season_strength")
    br = IND.business_cultural_ratios(long).select("province", "year", "month", "venue_market_share")
    monthly = hs.join(br, ["province", "year", "month"], "full")
    base = IND.expected_baseline(long, start, end, carry_months)
    d = F.col("cal_date")
    x = (spine.withColumn("year", F.year(d)).withColumn("month", F.month(d))
         .join(F.broadcast(monthly), ["province", "year", "month"], "left")
         .join(base, ["province", "cal_date"], "left"))
    cols = ["hotel_occupancy_index", "tourism_season_strength", "venue_market_share", "monthly_expected_baseline"]
    w = Window.partitionBy("venue_id").orderBy("cal_date").rowsBetween(Window.unboundedPreceding, 0)
    return x.select("venue_id", "cal_date",
                    *[F.coalesce(F.last(c, ignorenulls=True).over(w), F.lit(0.0)).alias(c) for c in cols])


def attach_indicator_features(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Monthly tourism features attached to every venue-day from ``start`` to ``end``."""
    return indicator_features(spark, root, start, end)


def flatten_weather_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Landed forecast payloads flattened into one row per fetch and forecast day."""
    return WX.flatten_forecasts(read_raw(spark, root, "weather_forecasts"))
