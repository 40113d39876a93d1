"""Usable rows and the quarantine of rows a fit cannot take."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.spec import LISTING_COLUMNS, LISTING_SPEC, FeatureSpec


def usable_condition(spec: FeatureSpec = LISTING_SPEC, label: bool = True) -> Column:
    """True when every feature (and the label) is non-null."""
    cols = spec.required if label else spec.features
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def usable_rows(df: DataFrame, spec: FeatureSpec = LISTING_SPEC, label: bool = True) -> DataFrame:
    """Rows that encoding, assembly and fitting accept; repeats kept."""
    return df.where(usable_condition(spec, label))


def null_reason(columns: tuple[str, ...] = LISTING_COLUMNS[1:]) -> Column:
    """Names of the null columns among ``columns``, in that order, joined by ','."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def quarantine(df: DataFrame, spec: FeatureSpec = LISTING_SPEC) -> DataFrame:
    """Rows that are not usable, with ``reason``: their null feature and label
    columns in listing column order."""
    order = tuple(c for c in LISTING_COLUMNS if c in spec.required)
    return df.where(~usable_condition(spec)).withColumn("reason", null_reason(order))
