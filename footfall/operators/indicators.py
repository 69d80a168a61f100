"""Monthly tourism indicators: unpivoting the sheets and the features derived from them.

Everything here runs at (indicator, province, year, month) grain, a few
thousand rows however much daily data exists; features reach venue-days by
a join on (province, year, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.constants import MONTH_COLUMNS
from footfall.functions.calendar import days_in_month, weekday_factor
from footfall.functions.parse import strict_number


def unpivot_monthly(raw: DataFrame, first_year: int = 2020, last_year: int = 2025) -> DataFrame:
    """Long table (indicator, province, year, month, value) from the monthly sheets."""
    indicator = F.regexp_replace(F.lower("file_stem"), " ", "_")
    header = F.min("row_no").over(Window.partitionBy("file_stem", "province"))
    year = F.regexp_replace("first_cell", "[^0-9]", "").try_cast("int")
    lines = (raw.select("*", indicator.alias("indicator"), header.alias("_hdr"), year.alias("year"))
             .where((F.col("row_no") != F.col("_hdr")) & F.col("year").between(first_year, last_year)))

    def cell(c):
        v = F.regexp_replace(F.col(c), "[, ]", "")
        return F.when(F.col(c).isNull() | (v == ""), F.lit(None).cast("double")).otherwise(
            F.coalesce(strict_number(v), F.lit(0.0)))

    months = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("month"), cell(c).alias("value"))
                                 for i, c in enumerate(MONTH_COLUMNS)]))
    long = lines.select("indicator", "province", "year", "row_no", months.alias("m"))
    w = Window.partitionBy("indicator", "province", "year", "m.month").orderBy(F.col("row_no").desc())
    return (long.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("indicator", "province", "year", F.col("m.month").alias("month"), F.col("m.value").alias("value")))


def month_grid(long: DataFrame) -> DataFrame:
    """Every province and year present, months 1 to 12."""
    return (long.select("province", "year").distinct()
            .select("province", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))


def wide_indicators(long: DataFrame) -> DataFrame:
    """(province, year, month) with H, C, T, M, V columns on the full month grid."""
    keys = {"hotel_guests": "H", "business_travel": "C", "theater_visits": "T", "museum_visits": "M",
            "venue_visits": "V"}
    piv = long.where(F.col("indicator").isin(*keys)).groupBy("province", "year", "month").agg(
        *[F.max(F.when(F.col("indicator") == k, F.col("value"))).alias(v) for k, v in keys.items()])
    return month_grid(long).join(piv, ["province", "year", "month"], "left")


def hotel_season_indices(long: DataFrame) -> DataFrame:
    g = wide_indicators(long)
    H = F.col("H")
    Y = F.avg("H").over(Window.partitionBy("province", "year"))
    by_month = Window.partitionBy("province", "month", H.isNull()).orderBy("H")
    below = F.rank().over(by_month) - 1
    n_years = F.count("H").over(Window.partitionBy("province", "month"))
    x = g.select("province", "year", "month", "H", Y.alias("Y"), below.alias("_below"), n_years.alias("_n"))
    Hc, Yc = F.col("H"), F.col("Y")
    idx = F.when(Hc.isNull() | Yc.isNull() | (Yc <= 0), F.lit(1.0)).otherwise(Hc / Yc)
    strength = F.when(Hc.isNull(), F.lit(50.0)).otherwise(F.lit(100.0) * F.col("_below") / F.col("_n"))
    mult = F.when(Hc.isNull(), F.lit(None).cast("double")).when(Yc <= 0, F.lit(1.0)).otherwise(Hc / Yc)
    return x.select("province", "year", "month", idx.alias("hotel_occupancy_index"),
                    strength.alias("tourism_season_strength"), mult.alias("seasonal_multiplier"),
                    F.greatest(F.lit(0.5), F.least(F.lit(1.5), idx)).alias("tourism_pressure_coefficient"))


def _ratio(num, den, *operands):
    cond = None
    for o in operands:
        cond = o.isNull() if cond is None else (cond | o.isNull())
    return F.when(cond, F.lit(None).cast("double")).when(den <= 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def business_cultural_ratios(long: DataFrame) -> DataFrame:
    g = wide_indicators(long)
    H, C, T, M, V = (F.col(c) for c in "HCTMV")
    E = F.coalesce(T, F.lit(0.0)) + F.coalesce(M, F.lit(0.0))
    comp = _ratio(M - V, V, M, V)
    return g.select(
        "province", "year", "month",
        _ratio(C, H, C, H).alias("international_visitor_ratio"),
        _ratio(C, H - C, C, H).alias("business_leisure_balance"),
        E.alias("cultural_engagement_score"),
        _ratio(E, H, H).alias("cultural_vs_tourism_ratio"),
        _ratio(V, M, V, M).alias("venue_market_share"),
        comp.alias("competitor_activity_index"),
        F.try_divide(F.lit(1.0), F.lit(1.0) + F.lit(0.1) * comp).alias("cultural_saturation_factor"),
    )


def month_tourism_rank(long: DataFrame) -> DataFrame:
    provinces = long.select("province").distinct()
    grid = provinces.select("province", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    means = (long.where(F.col("indicator") == "hotel_guests").groupBy("province", "month")
             .agg(F.avg("value").alias("mean_hotel_guests")))
    g = grid.join(means, ["province", "month"], "left")
    rank = F.row_number().over(Window.partitionBy("province").orderBy(F.col("mean_hotel_guests").desc_nulls_last(), "month"))
    x = g.select("province", "month", "mean_hotel_guests", rank.alias("month_tourism_rank"))
    r = F.col("month_tourism_rank")
    return x.select("*", F.when(r <= 4, 1).otherwise(0).alias("peak_season_flag"),
                    F.when((r >= 5) & (r <= 8), 1).otherwise(0).alias("shoulder_season_flag"))


def growth_momentum(long: DataFrame) -> DataFrame:
    yoy_base = F.first("value").over(Window.partitionBy("indicator", "province", "month").orderBy("year").rangeBetween(-1, -1))
    mom_base = F.first("value").over(Window.partitionBy("indicator", "province", "year").orderBy("month").rangeBetween(-2, -2))

    def pct(v, b):
        return (F.when(v.isNull() | b.isNull(), F.lit(None).cast("double")).when(b <= 0, F.lit(0.0))
                .otherwise(F.lit(100.0) * (v - b) / b))

    x = long.select("indicator", "province", "year", "month", "value", yoy_base.alias("_y"), mom_base.alias("_m"))
    return x.select("indicator", "province", "year", "month", pct(F.col("value"), F.col("_y")).alias("yoy_growth"),
                    pct(F.col("value"), F.col("_m")).alias("momentum"))


def expected_baseline(long: DataFrame, start: str, end: str, carry_months: bool = False) -> DataFrame:
    """Expected daily venue visits per province and date from the monthly venue indicator.

    With ``carry_months``, months without a figure take the last known month's, spread over their own weekdays.
    """
    provinces = long.select("province").distinct()
    spine = provinces.select("province", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("cal_date"))
    v = long.where(F.col("indicator") == "venue_visits").select("province", "year", "month", F.col("value").alias("V"))
    d = F.col("cal_date")
    x = spine.join(v, (spine.province == v.province) & (F.year(d) == v.year) & (F.month(d) == v.month), "left")
    if carry_months:
        x = x.withColumn("V", F.last("V", ignorenulls=True).over(Window.partitionBy(spine.province).orderBy("cal_date")))
    return x.select(spine.province, "cal_date",
                    (F.col("V") / days_in_month(d) * weekday_factor(d)).alias("monthly_expected_baseline"))
