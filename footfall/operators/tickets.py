"""Ticket scans: cleaning, de-duplication and daily / hourly roll-ups.

Scans are the only large fact. They cross the network once, keyed by all their
own columns, to remove copies; what follows is summed per venue-day before the
second exchange, so a busy venue-day, which grows with the data, never meets in
one task as scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.constants import SEGMENTS, SEGMENT_COLUMNS, TOTAL_COLUMN, TOTAL_NAME
from footfall.functions.parse import segment_code, text_date, text_hour, valid_timestamp_text

OPEN_HOURS = (10, 17)
#: Scans that a task sorts at once to find copies.
SCANS_PER_TASK = 5_000_000


def clean_scans(scans: DataFrame, all_groups: bool = False, opening_hours: tuple[int, int] | None = OPEN_HOURS,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep scans with a valid time (inside opening hours when given) and a known segment.

    Returns scan_id, venue_id, visit_date, hour, segment, visitors (null as 0).
    With ``all_groups`` every visitor group is kept and ``segment`` may be null. ``keep`` names further columns.
    """
    df = scans.select(
        "scan_id", "venue_id",
        F.col("scan_time"), F.col("visitor_group"), F.col("visitors"), *keep,
    ).where(valid_timestamp_text("scan_time"))
    df = df.select(
        "scan_id", "venue_id",
        text_date("scan_time").alias("visit_date"),
        text_hour("scan_time").alias("hour"),
        segment_code("visitor_group").alias("segment"),
        F.coalesce(F.col("visitors"), F.lit(0)).cast("long").alias("visitors"), *keep,
    )
    if opening_hours is not None:
        df = df.where(F.col("hour").between(*opening_hours))
    if not all_groups:
        df = df.where(F.col("segment").isNotNull())
    return df


def spread_scans(clean: DataFrame, scans: int) -> DataFrame:
    """Deal the cleaned ones of so many scans into more partitions where the session's would hold too many each."""
    needed = -(-scans // SCANS_PER_TASK)
    if needed <= int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return clean
    return clean.repartition(needed, *clean.columns)


def distinct_scans(clean: DataFrame) -> DataFrame:
    """Count each scan_id once.

    Copies are matched on every cleaned column, which also spreads them evenly; rows that
    reuse a scan_id with different content (which well-formed exports never do)
    are kept apart and the result does not depend on which copy is met first. Few scans have copies, so
    hashing them would keep nearly all that a task reads in memory, before and after the exchange; sorted
    scans are compared with their neighbours instead.
    """
    same = Window.partitionBy(*clean.columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return clean.withColumn("_copy", F.count("*").over(same)).where("_copy = 1").drop("_copy")


def daily_segment_counts(scans: DataFrame) -> DataFrame:
    """Sum of visitors per venue, day and segment column (wide), before gap filling."""
    clean = distinct_scans(spread_scans(clean_scans(scans), scans.count()))
    aggs = [F.sum(F.when(F.col("segment") == c, F.col("visitors")).otherwise(F.lit(0))).alias(c)
            for c in SEGMENT_COLUMNS]
    return clean.groupBy("venue_id", "visit_date").agg(*aggs)


def fill_date_gaps(df: DataFrame, keys: list[str], date_col: str, value_cols: list[str], fill=0) -> DataFrame:
    """Add the missing dates between each series' first and last date, values set to ``fill``.

    Each row is followed by the days up to the series' next row (found with
    ``lead``), so no spine table is joined and the input is read once.
    """
    nxt = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    with_next = df.select(*keys, F.col(date_col).alias("_orig"), *value_cols,
                          F.coalesce(F.date_sub(nxt, 1), F.col(date_col)).alias("_upto"))
    exploded = with_next.select(*keys, "_orig", *value_cols,
                                F.explode(F.sequence(F.col("_orig"), F.col("_upto"))).alias(date_col))
    own = F.col(date_col) == F.col("_orig")
    return exploded.select(*keys, date_col,
                           *[F.when(own, F.col(c)).otherwise(F.lit(fill)).alias(c) for c in value_cols])


def daily_entrance(scans: DataFrame) -> DataFrame:
    """Gap-free daily visitors per venue and segment, with the total of the six segments.

    Columns: venue_id, visit_date, rec_nl, rec_foreign, po, vo, student, extern, total_visitors.
    """
    counts = daily_segment_counts(scans)
    filled = fill_date_gaps(counts, ["venue_id"], "visit_date", SEGMENT_COLUMNS)
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SEGMENT_COLUMNS]
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in SEGMENT_COLUMNS), F.lit(0)).cast("long")
    return filled.select("venue_id", "visit_date", *cols, total.alias(TOTAL_COLUMN))


def segments_long(daily: DataFrame, include_total: bool = True, value_name: str = "visitors") -> DataFrame:
    """Wide daily table -> one row per venue, visit_date and segment display name."""
    pairs = list(SEGMENTS) + ([(TOTAL_NAME, TOTAL_COLUMN)] if include_total else [])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("segment"), F.col(col).alias(value_name)) for name, col in pairs
    ]))
    return daily.select("venue_id", "visit_date", stacked.alias("_s")).select(
        "venue_id", "visit_date", "_s.segment", f"_s.{value_name}")


def hourly_counts(scans: DataFrame) -> DataFrame:
    """Visitors per venue, day and opening hour (h10 ... h17) and the day total; every visitor group counts."""
    clean = distinct_scans(spread_scans(clean_scans(scans, all_groups=True), scans.count()))
    hours = list(range(OPEN_HOURS[0], OPEN_HOURS[1] + 1))
    return clean.groupBy("venue_id", "visit_date").agg(
        *[F.sum(F.when(F.col("hour") == h, F.col("visitors")).otherwise(F.lit(0))).alias(f"h{h}") for h in hours],
        F.sum("visitors").alias("total"),
    )


def hourly_profile(scans: DataFrame) -> DataFrame:
    """Mean visitors per opening hour and per day, by venue, year and weekday (Monday = 0).

    Every visitor group counts; only days with at least one kept scan enter the mean.
    """
    hours = list(range(OPEN_HOURS[0], OPEN_HOURS[1] + 1))
    per_day = hourly_counts(scans)
    return (per_day
            .groupBy("venue_id", F.year("visit_date").alias("year"), F.weekday("visit_date").alias("weekday"))
            .agg(*[F.bround(F.avg(f"h{h}"), 1).alias(f"h{h}") for h in hours],
                 F.bround(F.avg("total"), 1).alias("total")))


def quality_report(scans: DataFrame) -> DataFrame:
    """Rows by data problem per venue and export file.

    One exchange on scan_id finds copies inside a file and re-exports across files.
    """
    by_scan = Window.partitionBy("scan_id")
    in_file = Window.partitionBy("scan_id", "source_file", "venue_id").orderBy("scan_time")
    valid = valid_timestamp_text("scan_time")
    hour = text_hour("scan_time")
    df = scans.select(
        "venue_id", "source_file", "scan_id", "visitors",
        valid.alias("_valid"), hour.alias("_hour"), segment_code("visitor_group").alias("_seg"),
        (F.min("source_file").over(by_scan) != F.max("source_file").over(by_scan)).alias("_reexp"),
        (F.row_number().over(in_file) > 1).alias("_repeat"),
    )
    return df.groupBy("venue_id", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_repeat").alias("repeated_rows"),
        F.count_if("_reexp").alias("reexported_rows"),
        F.count_if(~F.col("_valid")).alias("bad_time"),
        F.count_if(F.col("_valid") & ((F.col("_hour") < 10) | (F.col("_hour") > 17))).alias("out_of_hours"),
        F.count_if(F.col("_seg").isNull()).alias("unknown_group"),
        F.count_if(F.col("visitors").isNull()).alias("null_visitors"),
        F.count_if(F.col("visitors") == 0).alias("zero_visitors"),
        F.count_if(F.col("visitors") < 0).alias("negative_visitors"),
    )


def approx_distinct_by_month(scans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Raw rows and approximate distinct scan_ids per venue and month (HyperLogLog++)."""
    df = scans.select("venue_id", "scan_id", "scan_time").where(valid_timestamp_text("scan_time"))
    return (df.groupBy("venue_id", F.trunc(text_date("scan_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.approx_count_distinct("scan_id", rsd).alias("distinct_scans")))


def approx_visit_quantiles(scans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visitors per scan (null visitors left out).

    percentile_approx keeps a bounded sketch per group, so a hot venue costs no
    more memory than a quiet one.
    """
    clean = distinct_scans(spread_scans(clean_scans(scans.where(F.col("visitors").isNotNull())), scans.count()))
    names = {c: n for n, c in SEGMENTS}
    seg_name = F.create_map(*[x for c in SEGMENT_COLUMNS for x in (F.lit(c), F.lit(names[c]))])
    q = F.percentile_approx("visitors", [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("venue_id", "segment")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("venue_id", seg_name[F.col("segment")].alias("segment"), "n",
                    F.col("_q")[0].cast("long").alias("q50"), F.col("_q")[1].cast("long").alias("q90"),
                    F.col("_q")[2].cast("long").alias("q99")))
