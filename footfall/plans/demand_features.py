"""The wide demand feature table: everything the modelling table knows before a day, and the history of earlier days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.constants import SEGMENT_GROUPS, TARGETS
from footfall.functions.calendar import calendar_features, weather_flags
from footfall.operators.gaps import GapFiller
from footfall.operators.roles import FEATURE, columns_of, with_role
from footfall.operators.series import lag_columns, same_weekday_columns, trailing_columns
from footfall.operators.store import materialize
from footfall.plans.learning import history_span
from footfall.plans.serving import modelling_table
from footfall.plans.tickets import entrance

#: Families whose gaps must not be filled from neighbouring days, which would show a day its own count.
HISTORY = ("lag", "rolling", "group_history")


def _history(value: str, keys: list[str], prefix: str = "", weekday: bool = True) -> dict[str, dict]:
    """Columns over earlier days of one series, by family."""
    lags = lag_columns(value, keys, "visit_date", [1, 7, 14, 28], f"{prefix}lag_")
    return {"lag": lags | (same_weekday_columns(value, keys, "visit_date") if weekday else {}),
            "rolling": trailing_columns(value, keys, "visit_date", [7, 14, 30], prefix=f"{prefix}rolling_")}


def wide_demand_features(days: DataFrame, test_share: float = 0.2) -> DataFrame:
    """One row per venue, day and target from ``days``, a modelling table with column roles.

    Features are the columns of that role, calendar and weather flags, the lags and trailing windows of the
    target, and those of the recreational and educational groups. Columns that are only known after the
    day feed history columns of later days and go no further.
    """
    known = days.where("total_visitors is not null").withColumnRenamed("cal_date", "visit_date")
    given = columns_of(known)
    groups = {g: sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0)) for g, columns in SEGMENT_GROUPS.items()}
    wide = known.withColumns({f"{g}_total": total for g, total in groups.items()})
    of_groups = {n: c for g in groups for columns in _history(f"{g}_total", ["venue_id"], f"{g}_", weekday=False).values()
                 for n, c in columns.items()}
    calendar = {n: c for n, c in calendar_features("visit_date").items() if n not in ("year", "month", "day_of_year")}
    flags = weather_flags("mean_temp_c", "precipitation_mm")
    target = F.explode(F.array(*[F.struct(F.lit(c).alias("target"), F.col(c).cast("double").alias("actual")) for _, c in TARGETS]))
    added = {"group_history": of_groups, "calendar": calendar, "weather": flags}
    wide = wide.withColumns({n: c for columns in added.values() for n, c in columns.items() if n not in given})
    features = list(dict.fromkeys([*given, *(n for columns in added.values() for n in columns)]))
    series = ["venue_id", "target"]
    # Only now one row per target: windows over the days must see each day once.
    rows = wide.select("venue_id", "visit_date", target.alias("t"), *features).select("venue_id", "visit_date", "t.*", *features)
    own = _history("actual", series)
    n = F.count("*").over(Window.partitionBy(*series))
    place = F.row_number().over(Window.partitionBy(*series).orderBy("visit_date"))
    split = F.when(place <= F.floor(n * (1 - test_share)), "train").otherwise("test")
    table = rows.select("venue_id", "visit_date", "target", split.alias("split"), "actual", *(F.col(c).cast("double").alias(c) for c in features),
                        *(c.cast("double").alias(n) for columns in own.values() for n, c in columns.items()))
    families = given | {n: family for family, columns in (added | own).items() for n in columns}
    for family in dict.fromkeys(families.values()):
        table = with_role(table, FEATURE, [n for n, f in families.items() if f == family], family)
    return table


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of all venues' history, gaps left open; written once and read back with its roles."""
    daily = materialize(entrance(spark, root), spark, "history")
    days = materialize(modelling_table(spark, root, *history_span(daily), daily=daily), spark, "modelling_days")
    return materialize(wide_demand_features(days), spark, "wide_demand_features")


def demand_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The demand feature table with gaps filled by what the training days tell."""
    table = demand_features(spark, root)
    families = columns_of(table)
    filler = GapFiller(inputCols=list(families), constantCols=[c for c, f in families.items() if f in HISTORY],
                       seriesCols=["venue_id", "target"], orderCol="visit_date")
    return filler.fit(table.where("split = 'train'")).transform(table)


def correlations(table: DataFrame) -> DataFrame:
    """(target, feature, correlation, is_history) of every feature with the target's counts.

    All co-moments are summed in one pass over the table; a row counts for a feature if both values are known.
    Features that never vary have none.
    """
    families = columns_of(table)

    def correlation(feature: str) -> Column:
        spread = [F.stddev_pop(F.when(F.col(other).isNotNull(), F.col(c))) for c, other in ((feature, "actual"), ("actual", feature))]
        return F.try_divide(F.covar_pop(feature, "actual"), spread[0] * spread[1])

    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), correlation(c).alias("correlation"),
                               F.lit(f in HISTORY).alias("is_history")) for c, f in families.items()])
    found = table.groupBy("target").agg(pairs.alias("pairs")).select("target", F.explode("pairs").alias("p")).select("target", "p.*")
    return found.where("correlation is not null")


def top_correlations(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n most positively and most negatively correlated demand features with each target."""
    found = correlations(demand_features(spark, root))
    high = F.row_number().over(Window.partitionBy("target").orderBy(F.col("correlation").desc(), "feature"))
    low = F.row_number().over(Window.partitionBy("target").orderBy("correlation", "feature"))
    names = F.create_map(*[F.lit(x) for name, c in TARGETS for x in (c, name)])
    positive = F.col("correlation") >= 0
    return (found.withColumns({"high": high, "low": low}).where((positive & (F.col("high") <= n)) | (~positive & (F.col("low") <= n)))
            .select(names[F.col("target")].alias("segment"), "feature", "correlation",
                    F.when(positive, "positive").otherwise("negative").alias("direction"), "is_history"))
