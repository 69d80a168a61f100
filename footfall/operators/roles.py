"""What a column is for, kept in the column's own metadata.

Spark carries metadata through selections, joins and Parquet files. Models choose their features by role,
so a column that only becomes known during the day can't be picked up by its type or name, and a column
without a role is never a feature.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known before the day begins; models may learn from it.
FEATURE = "feature"
#: Known only after the day: counts and what follows from them.
OUTCOME = "outcome"


def with_role(df: DataFrame, role: str, columns: Iterable[str], family: str | None = None) -> DataFrame:
    """Give ``columns`` a role and, for features, the family that reports group them by."""
    tagged = set(columns)
    meta = {"role": role} | ({"family": family} if family else {})
    return df.select(*(F.col(f"`{c}`").alias(c, metadata=meta) if c in tagged else F.col(f"`{c}`") for c in df.columns))


def columns_of(df: DataFrame, role: str = FEATURE) -> dict[str, str | None]:
    """Columns of a role in table order, each with its family."""
    return {f.name: f.metadata.get("family") for f in df.schema if f.metadata.get("role") == role}
