"""Data profiles checked against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabreg.operators import profiling
from tabreg.plans import listings

CATEGORIES = ("material", "shape", "brand", "shop")


def test_cardinality_counts_raw_values(spark):
    df = spark.createDataFrame([("a", None), ("A", None), (None, None), ("a ", None)], "m STRING, s STRING")
    got = sorted(map(tuple, profiling.approx_cardinality({"t": df}, ("m", "s")).collect()))
    assert got == [("t", "m", 3), ("t", "s", 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cardinality_within_five_percent_of_exact(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.table_name, r.column_name): r.approx_distinct
           for r in listings.category_cardinality_approx(spark, base).collect()}
    for table in ("gem_prices", "gem_prices_ja", "gem_unpriced"):
        df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
        exact = df.agg(*[F.countDistinct(c).alias(c) for c in CATEGORIES]).first()
        for c in CATEGORIES:
            assert abs(got[(table, c)] - exact[c]) <= 0.05 * exact[c], (table, c)


def test_reports_cover_empty_tables(spark, small_dir, tmp_path):
    for name in ("gem_prices", "gem_prices_ja"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    base = str(tmp_path)
    assert sorted(map(tuple, listings.kfold_assign(spark, base).collect())) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert sorted(map(tuple, listings.random_split(spark, base).collect())) == [("test", 0), ("train", 0)]
    bins = listings.bins_required(spark, base).collect()
    assert len(bins) == 8 and {tuple(r)[2:] for r in bins} == {(0, 0, 1, True)}
