"""Encoding of text columns for models, with levels learned from the data at fit time.

Levels are computed as a small (column, value, code) table: distinct values
per column, ranked within the column. Only columns with few levels (at most
``max_dummies``) are brought to the driver, as lists of at most that many
names, to name their indicator columns; other columns are encoded by a join
with the level table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def level_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, code, levels): sorted distinct non-null values per column, code from 0."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                  for c in cols]))
    vals = df.select(stacked.alias("s")).select("s.column", "s.value").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return vals.select("column", "value", (F.row_number().over(w) - 1).alias("code"),
                       F.count(F.lit(1)).over(Window.partitionBy("column")).alias("levels"))


def encode_categoricals(df: DataFrame, keys: list[str], text_cols: list[str], flag_cols: list[str] | None = None,
                        max_dummies: int = 10) -> DataFrame:
    """Flags to 0/1; text with at most ``max_dummies`` levels to indicators without the first level; else codes (-1 for null)."""
    levels = level_table(df, text_cols)
    small = (levels.where(F.col("levels") <= max_dummies).groupBy("column")
             .agg(F.sort_array(F.collect_list("value")).alias("vals")).collect())
    dummies = {r["column"]: r["vals"] for r in small}
    out = df.select(*keys, *text_cols, *(flag_cols or []))
    cols = list(keys) + [F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in (flag_cols or [])]
    for c in text_cols:
        used: set[str] = set()
        for v in dummies.get(c, [])[1:]:
            name = f"{c}__{_safe(v)}"
            while name in used:
                name += "_"
            used.add(name)
            cols.append(F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(name))
    coded = [c for c in text_cols if c not in dummies]
    for c in coded:
        lv = levels.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}__code"))
        out = out.join(lv, c, "left")
    cols += [F.coalesce(F.col(f"{c}__code"), F.lit(-1)).alias(f"{c}__code") for c in coded]
    return out.select(*cols)


def level_text(column: str) -> Column:
    """Text as levels compare it: lower case, without outer blanks; null where nothing is left."""
    return F.nullif(F.trim(F.lower(F.col(column))), F.lit(""))


def fit_levels(train: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, code, levels) of the texts in training rows, to be saved with a model."""
    return level_table(train.select(*(level_text(c).alias(c) for c in cols)), cols)


def apply_levels(df: DataFrame, levels: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``<column>_code`` from saved levels: -1 for missing text, the number of levels for any other text.

    Later texts never change the codes of earlier ones, nor the columns.
    """
    sizes = {r["column"]: r["levels"] for r in levels.select("column", "levels").distinct().collect()}
    for c in cols:
        own = levels.where(F.col("column") == c).select(F.col("value").alias(f"_{c}"), F.col("code").alias(f"{c}_code"))
        code = F.when(F.col(f"_{c}").isNull(), -1).otherwise(F.coalesce(f"{c}_code", F.lit(sizes.get(c, 0)))).cast("int")
        df = df.withColumn(f"_{c}", level_text(c)).join(own, f"_{c}", "left").withColumn(f"{c}_code", code).drop(f"_{c}")
    return df


def _safe(v: str) -> str:
    import re
    return re.sub(r"[^0-9a-zA-Z]+", "_", v).strip("_").lower() or "blank"
