"""Target means, price explanations and price ranges."""

from __future__ import annotations

import hashlib
from itertools import combinations
from math import factorial

import pytest
from pyspark.sql import functions as F

from tabreg.operators.explanations import explain_prices
from tabreg.operators.model import TreeSettings, fit_price_model
from tabreg.operators.ranges import fit_ranges
from tabreg.operators.target_means import fit_target_means
from tabreg.operators.trees import split_rows
from tabreg.plans import pricing, pricing_sql
from tabreg.spec import FeatureSpec
from tests.compare import assert_same, duck

SPEC = FeatureSpec(categorical=("brand",), numeric=("weight",))


def fold(key):
    return int(hashlib.md5(f"0:{key}".encode()).hexdigest()[:8], 16) % 3


def test_held_out_listings_get_exact_means(spark, mid_dir):
    got = pricing.wide_category_model(spark, mid_dir)
    assert_same(got.drop("prediction"), duck(mid_dir), pricing_sql.HELD_OUT_CATEGORY_MEANS_SQL)
    inputs = ["weight", "material_mean", "shape_mean", "brand_mean", "shop_mean"]
    assert got.groupBy(*inputs).agg(F.countDistinct("prediction").alias("n")).where("n > 1").count() == 0


def test_no_price_enters_its_own_row(spark, tmp_path):
    rows = [(i, f"b{i % 7}", i % 11, i * 3) for i in range(200)] + [(999, "alone", 1, 10**6)]
    df = spark.createDataFrame(rows, "id long, brand string, weight int, price int")
    means = fit_target_means(df, f"{tmp_path}/means", SPEC)
    got = {r.id: r.brand_mean for r in means.encode_training(df).collect()}
    for key, brand, *_ in rows:
        others = [(b, price) for i, b, _, price in rows if fold(i) != fold(key)]
        m = sum(p for _, p in others) / len(others)
        same = [p for b, p in others if b == brand]
        assert got[key] == pytest.approx((sum(same) + 10 * m) / (len(same) + 10))
    new = means.encode(spark.createDataFrame([("b1",), ("new",), (None,)], "brand string")).collect()
    assert [r.brand_mean == pytest.approx(means.overall) for r in new] == [False, True, True]


def test_a_hundred_thousand_levels_fit_in_32_bins(spark, tmp_path):
    df = spark.range(200_000).select("id", F.concat(F.lit("b"), F.col("id") % 100_000).alias("brand"), F.lit(1).alias("weight"), (F.col("id") % 2 * 100).cast("int").alias("price"))
    means = fit_target_means(df, f"{tmp_path}/means", SPEC)
    spec = FeatureSpec(categorical=(), numeric=(*means.columns, "weight"))
    model = fit_price_model(means.encode_training(df), spec, TreeSettings(max_iter=2), strict_bins=True)
    assert model.bins == 32
    assert model.predict(means.encode(df)).where("abs(prediction - price) < 50").count() == df.count()


def test_effects_equal_all_subsets(spark, tmp_path):
    """Shapley values from the expected prediction of each set of known features."""
    rows = [(i, "abc"[i % 3], "xy"[i // 3 % 2], i * 7 % 13, i * 5 % 9, (i % 3) * 10 + (i * 7 % 13) * (i // 3 % 2) + i * 5 % 9) for i in range(300)]
    spec = FeatureSpec(categorical=("brand", "shop"), numeric=("weight", "size"))
    df = spark.createDataFrame(rows, "id long, brand string, shop string, weight int, size int, price int")
    model = fit_price_model(df, spec, TreeSettings(max_iter=4, max_depth=4), handle_invalid="keep")
    trees = split_rows(spark, model, f"{tmp_path}/trees")

    def expected(tree, at, row, known):
        node = tree[at]
        if node["left"] < 0:
            return node["prediction"]
        if node["slot"] in known:
            value = row[node["slot"]]
            left = value in node["goes_left"] if node["levels"] >= 0 else value <= node["goes_left"][0]
            return expected(tree, node["left"] if left else node["right"], row, known)
        parts = [(tree[c]["rows"], expected(tree, c, row, known)) for c in (node["left"], node["right"])]
        return sum(n * v for n, v in parts) / node["rows"]

    def value(row, known):
        return sum(tree[0]["weight"] * expected(tree, 0, row, known) for tree in trees)

    new = df.limit(12).union(spark.createDataFrame([(900, None, "x", 3, 4, 0), (901, "new", "y", 99, -5, 0)], df.schema))
    explained = explain_prices(model, new, f"{tmp_path}/again")
    codes = {r.id: (r.brandIndex, r.shopIndex, r.weight, r["size"]) for r in model.features(new, "keep").collect()}
    for r in explained.collect():
        row, effects = codes[r.id], []
        for f in range(4):
            rest = [g for g in range(4) if g != f]
            sets = [set(s) for n in range(4) for s in combinations(rest, n)]
            effects.append(sum(factorial(len(s)) * factorial(3 - len(s)) / 24 * (value(row, s | {f}) - value(row, s)) for s in sets))
        assert [r.brand_effect, r.shop_effect, r.weight_effect, r.size_effect] == pytest.approx(effects)
        assert r.base == pytest.approx(sum(x[-1] for x in rows) / len(rows))
        assert r.base + sum(effects) == pytest.approx(r.prediction)


def test_effects_of_new_listings_add_up(spark, small_dir):
    got = pricing.price_explanations(spark, small_dir)
    total = sum((F.col(c) for c in got.columns if c.endswith("_effect")), F.col("base"))
    assert got.where(F.abs(total - F.col("prediction")) > 1e-6).count() == 0
    assert got.select("base").distinct().count() == 1
    assert got.count() == spark.read.parquet(f"{small_dir}/gem_unpriced.parquet").where("weight is not null").count()


def test_ranges_hold_nine_of_ten_prices(spark, mid_dir):
    got = pricing.price_ranges(spark, mid_dir).persist()
    assert got.where("low <= prediction and prediction <= high").count() == got.count()
    priced = got.where("price is not null")
    held = F.avg(F.col("price").between(F.col("low"), F.col("high")).cast("int"))
    assert 0.88 <= priced.select(held).first()[0] <= 0.92
    cuts = [float("-inf"), *priced.approxQuantile("prediction", [1 / 3, 2 / 3], 0), float("inf")]
    for low, high in zip(cuts, cuts[1:]):
        assert 0.85 <= priced.where((F.col("prediction") > low) & (F.col("prediction") <= high)).select(held).first()[0] <= 0.95


def test_ranges_of_few_and_no_rows(spark):
    df = spark.createDataFrame([(10, 9.0), (None, 3.0)], "price int, prediction double")
    got = fit_ranges(df).add(df).collect()
    assert [(r.low, r.high) for r in got] == [(9.0, 10.0), (3.0, 4.0)]
    assert {(r.low, r.high) for r in fit_ranges(df.limit(0)).add(df).collect()} == {(9.0, 9.0), (3.0, 3.0)}
