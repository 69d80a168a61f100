"""Calendar and weather attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.constants import WEEKDAY_VISIT_FACTORS


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday_index(col) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(_c(col))


def weekday_name(col) -> Column:
    """Full English weekday name, independent of the JVM locale."""
    return F.date_format(_c(col), "EEEE")


def is_weekend(col) -> Column:
    return (weekday_index(col) >= 5).cast("int")


def season_name(col) -> Column:
    """winter Dec-Feb, spring Mar-May, summer Jun-Aug, autumn Sep-Nov."""
    m = F.month(_c(col))
    return (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer").otherwise("autumn"))


def calendar_features(col) -> dict[str, Column]:
    """Year, month, weekday (Monday = 0) and day-type flags of a date."""
    d = _c(col)
    wd = weekday_index(d)
    m = F.month(d)
    return {
        "year": F.year(d),
        "month": m,
        "weekday": wd,
        "is_weekend": (wd >= 5).cast("int"),
        "is_monday": (wd == 0).cast("int"),
        "is_friday": (wd == 4).cast("int"),
        "is_saturday": (wd == 5).cast("int"),
        "is_sunday": (wd == 6).cast("int"),
        "is_summer": m.isin(6, 7, 8).cast("int"),
        "season_winter": m.isin(12, 1, 2).cast("int"),
        "season_spring": m.isin(3, 4, 5).cast("int"),
        "season_summer": m.isin(6, 7, 8).cast("int"),
        "day_of_year": F.dayofyear(d),
    }


def weather_flags(temp, rain) -> dict[str, Column]:
    """Good/bad weather flags and right-closed temperature and rain bands; null gives 0."""
    t, r = _c(temp), _c(rain)

    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    return {
        "good_weather": flag((t > 15) & (r < 1)),
        "bad_weather": flag((t < 10) | (r > 5)),
        "temp_mild": flag((t > 5) & (t <= 15)),
        "temp_warm": flag((t > 15) & (t <= 25)),
        "temp_hot": flag(t > 25),
        "rain_light": flag((r > 0.1) & (r <= 5)),
        "rain_heavy": flag(r > 5),
    }


def weekday_factor(col) -> Column:
    """Expected share of visits on the date's weekday, Monday first."""
    arr = F.array(*[F.lit(float(x)) for x in WEEKDAY_VISIT_FACTORS])
    return F.element_at(arr, weekday_index(col) + 1)


def days_in_month(col) -> Column:
    return F.dayofmonth(F.last_day(_c(col)))
