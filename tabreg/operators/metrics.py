"""Regression metrics in one aggregation pass.

Rows where the label or the prediction is null are left out; ``n`` counts
the rows used.  ``r2 = 1 - mse / var_pop(label)`` against the scored rows'
own mean, NULL when the label is constant.  Grouped metrics are partially
aggregated per partition before the shuffle, so a dominant group costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _terms(label: str, prediction: str) -> tuple[Column, Column]:
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    return y, p


def regression_metrics(
    scored: DataFrame,
    label: str = "price",
    prediction: str = "prediction",
    by: list[str] | tuple[str, ...] = (),
    metrics: tuple[str, ...] = ("n", "rmse", "mse", "r2", "mae"),
) -> DataFrame:
    """n, rmse, mse, r2 and mae over ``scored``, optionally per group."""
    y, p = _terms(label, prediction)
    rows = scored.where(y.isNotNull() & p.isNotNull())
    err = y - p
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(y).alias("_var"),
        F.avg(y).alias("mean_label"),
    )
    exprs = {
        "n": F.col("n"),
        "rmse": F.sqrt("mse").alias("rmse"),
        "mse": F.col("mse"),
        "r2": F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2"),
        "mae": F.col("mae"),
        "mean_label": F.col("mean_label"),
    }
    return agg.select(*by, *[exprs[m] for m in metrics])


def rmse(scored: DataFrame, label: str = "price", prediction: str = "prediction") -> DataFrame:
    return regression_metrics(scored, label, prediction, metrics=("n", "rmse"))


def mse(scored: DataFrame, label: str = "price", prediction: str = "prediction") -> DataFrame:
    return regression_metrics(scored, label, prediction, metrics=("n", "mse"))


def r2(scored: DataFrame, label: str = "price", prediction: str = "prediction") -> DataFrame:
    return regression_metrics(scored, label, prediction, metrics=("n", "r2"))


def mae(scored: DataFrame, label: str = "price", prediction: str = "prediction") -> DataFrame:
    return regression_metrics(scored, label, prediction, metrics=("n", "mae"))
