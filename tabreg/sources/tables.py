"""Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.conf import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``.  Filters and projections applied later
    are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(base, name))
