"""Per-group ordinary least squares from sufficient statistics.

Each group's fit needs only X'X and X'y, which Spark accumulates with partial
aggregation on every executor; only one small row of sums per group crosses
the network, whatever the number of rows. The solve (a pseudo-inverse, which
gives the minimum-norm solution when the system is singular) runs in a grouped
pandas function on that one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum_cols(names: list[str], target: str):
    aggs = []
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx__{a}__{b}"))
        aggs.append(F.sum(F.col(a) * F.col(target)).alias(f"xy__{a}"))
    return aggs


def fit_ols(df: DataFrame, keys: Sequence[str], predictors: Sequence[str], target: str) -> DataFrame:
    """Coefficients (intercept first) per group, fitted on rows where target and predictors are all non-null.

    Returns keys plus ``coef_intercept`` and ``coef_<predictor>`` columns.
    """
    keys = list(keys)
    names = ["_one"] + list(predictors)
    ok = F.col(target).isNotNull()
    for p in predictors:
        ok = ok & F.col(p).isNotNull()
    rows = df.where(ok).select(*keys, F.lit(1.0).alias("_one"),
                               *[F.col(p).cast("double").alias(p) for p in predictors],
                               F.col(target).cast("double").alias(target))
    stats = rows.groupBy(*keys).agg(*_sum_cols(names, target))
    out_cols = ["coef_intercept"] + [f"coef_{p}" for p in predictors]
    schema = ", ".join([f"{k} {t}" for k, t in _key_types(df, keys)] + [f"{c} double" for c in out_cols])
    n = len(names)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            xtx = np.zeros((n, n))
            xty = np.zeros(n)
            for i, a in enumerate(names):
                for j in range(i, n):
                    b = names[j]
                    xtx[i, j] = xtx[j, i] = r[f"xx__{a}__{b}"]
                xty[i] = r[f"xy__{a}"]
            beta = np.linalg.pinv(xtx, rcond=1e-12, hermitian=True) @ xty
            out.append([r[k] for k in keys] + list(beta))
        return pd.DataFrame(out, columns=keys + out_cols)

    import sys
    from footfall.session import ship_module
    ship_module(sys.modules[__name__])
    return stats.groupBy(*keys).applyInPandas(solve, schema)


def _key_types(df: DataFrame, keys):
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(k, types[k]) for k in keys]


def predict(coefs: DataFrame, predictors: Sequence[str]) -> Column:
    """Linear prediction from ``coef_*`` columns joined onto the rows."""
    e = F.col("coef_intercept")
    for p in predictors:
        e = e + F.col(f"coef_{p}") * F.col(p).cast("double")
    return e
