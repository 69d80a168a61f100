"""Parsing of dirty landed text into typed values.

All parsers are null-safe and never raise under ANSI mode: unreadable input
becomes null (or a documented default), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.constants import SEGMENTS, STAFFING_LEVELS, FEATURE_LEVEL_DEFAULT, UNKNOWN_LEVEL_CODE

SCAN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_SCAN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_timestamp_text(col, fmt: str = SCAN_TIME_FORMAT) -> Column:
    """True when the text parses strictly with ``fmt`` ('-', null and junk give false)."""
    c = _c(col)
    parses = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    if fmt != SCAN_TIME_FORMAT:
        return parses
    # The format's own parser takes many times as long; only years beyond four digits need it.
    return F.when(c.rlike(_SCAN_TIME), text_date(c).isNotNull()).when(F.length(c) > 19, parses).otherwise(F.lit(False))


def text_date(col) -> Column:
    """Calendar date of a valid 'yyyy-MM-dd HH:mm:ss' text, independent of the session time zone."""
    day = F.substring(_c(col), 1, 10)
    # A cast alone would also read the first ten characters of a longer year as a month.
    return F.when(F.substring(day, 5, 1) == "-", day.try_cast("date"))


def text_hour(col) -> Column:
    """Clock hour of a valid 'yyyy-MM-dd HH:mm:ss' text."""
    return F.substring(_c(col), 12, 2).try_cast("int")


def text_timestamp_ntz(col) -> Column:
    """Naive timestamp of a valid 'yyyy-MM-dd HH:mm:ss' text (null when invalid)."""
    c = _c(col)
    parsed = F.when(F.length(c) == 19, c.try_cast("timestamp_ntz")).otherwise(F.to_timestamp_ntz(c, F.lit(SCAN_TIME_FORMAT)))
    return F.when(valid_timestamp_text(c), parsed)


def segment_code(col) -> Column:
    """Visitor group text -> segment column name; other groups and nulls give null."""
    codes = F.create_map(*[F.lit(x) for name, code in SEGMENTS for x in (name.lower(), code)])
    return codes[F.lower(F.trim(_c(col)))]


def strict_number(col) -> Column:
    """Text that is a decimal number, as a double; ``12d``, ``NaN`` and ``Infinity`` are text and give null."""
    c = F.trim(_c(col))
    return F.when(c.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def parse_count(col) -> Column:
    """Planning-sheet count cell: trimmed text read as a number, else null."""
    return strict_number(col)


def scrub_number(col) -> Column:
    """Keep digits, '.' and '-' only, read as a number; null, empty or unreadable gives 0."""
    cleaned = F.regexp_replace(_c(col), r"[^0-9.\-]", "")
    return F.coalesce(cleaned.try_cast("double"), F.lit(0.0))


def parse_sheet_date(col) -> Column:
    """'dd-MMM-yy' with an English month in any case; yy is 20yy."""
    return F.try_to_date(_c(col), "dd-MMM-yy")


def parse_iso_date(col) -> Column:
    """Strict 'yyyy-MM-dd' text, null when invalid."""
    return F.try_to_date(_c(col), "yyyy-MM-dd")


def level_code(col, default: int = UNKNOWN_LEVEL_CODE) -> Column:
    """Staffing level text (trimmed, case-sensitive) -> ordinal code, ``default`` otherwise."""
    lv = F.trim(_c(col))
    expr = None
    for name, code in STAFFING_LEVELS:
        cond = lv == F.lit(name)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default)).cast("int")


def feature_level_code(col) -> Column:
    """Level code for features: unknown levels count as the middle level."""
    return level_code(col, FEATURE_LEVEL_DEFAULT)


def level_name(code_col) -> Column:
    """Ordinal code -> staffing level text."""
    c = _c(code_col)
    expr = None
    for name, code in STAFFING_LEVELS:
        expr = F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name))
    return expr


def standard_name(col) -> Column:
    """A column header in lower case, with every blank and slash as an underscore; nothing is trimmed."""
    return F.translate(F.lower(_c(col)), " /", "__")
