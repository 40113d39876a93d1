"""Boosted trees, metrics and tuning on small cases and on the items table."""

from __future__ import annotations

import math
import re

import pytest
from tabreg.operators.metrics import regression_metrics
from tabreg.operators.model import  TreeSettings, fit_price_model
from tabreg.operators.splitting import kfold_assign
from tabreg.operators.trees import OTHER_LEVEL, tree_table
from tabreg.spec import FeatureSpec

STUMP = FeatureSpec(label="price", categorical=(), numeric=("weight",))


def stump_rows(spark):
    return spark.createDataFrame([(1, 10), (2, 20), (3, 60), (4, 100)], "weight INT, price INT")


def test_one_stump(spark):
    df = stump_rows(spark)
    model = fit_price_model(df, STUMP, TreeSettings(max_iter=1, max_depth=1))
    preds = [r.prediction for r in model.predict(df).orderBy("weight").collect()]
    assert preds == pytest.approx([15, 15, 80, 80])


def test_two_stumps_fit_twice_the_residual(spark):
    df = stump_rows(spark)
    model = fit_price_model(df, STUMP, TreeSettings(max_iter=2, max_depth=1, step_size=0.1))
    preds = [r.prediction for r in model.predict(df).orderBy("weight").collect()]
    assert preds == pytest.approx([13.6667, 13.6667, 78.6667, 84], abs=1e-3)


def test_metrics(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 39.0)], "price DOUBLE, prediction DOUBLE")
    m = regression_metrics(df).first()
    assert m.n == 4 and m.mse == pytest.approx(4.5) and m.rmse == pytest.approx(2.1213, abs=1e-4)
    assert m.mae == pytest.approx(2.0) and m.r2 == pytest.approx(0.964)


def test_constant_label_has_no_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "price DOUBLE, prediction DOUBLE")
    m = regression_metrics(df).first()
    assert m.mse == pytest.approx(0.5) and m.r2 is None


def test_metrics_skip_null_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (3.0, None)], "price DOUBLE, prediction DOUBLE")
    assert regression_metrics(df).first().n == 1


def test_null_label_raises(spark):
    df = spark.createDataFrame([(1, 10), (2, None)], "weight INT, price INT")
    with pytest.raises(Exception):
        fit_price_model(df, STUMP, TreeSettings(max_iter=1, max_depth=1))


def test_unseen_category_in_test_rows_never_enters_vocabulary(spark):
    spec = FeatureSpec(label="price", categorical=("shop",), numeric=("weight",))
    train = spark.createDataFrame([("A", 1, 10), ("B", 2, 20), ("A", 3, 30)], "shop STRING, weight INT, price INT")
    test = spark.createDataFrame([("C", 1, 10), ("A", 2, 20)], "shop STRING, weight INT, price INT")
    model = fit_price_model(train, spec, TreeSettings(max_iter=2, max_depth=2))
    assert model.labels == {"shop": ["A", "B"]}
    assert [r.shop for r in model.predict(test, "skip").collect()] == ["A"]
    kept = model.transform(test, "keep").withColumn("unseen", model.unseen_count()).orderBy("weight").collect()
    assert [r.unseen for r in kept] == [1, 0]


def _repeated(spark):
    """Listings whose features repeat with other prices."""
    rows = [(i, "AB"[i % 2], i % 3, 10 * (i % 2) + 7 * (i % 3) + i % 5) for i in range(60)]
    return spark.createDataFrame(rows, "id BIGINT, shop STRING, weight INT, price INT"), FeatureSpec("price", ("shop",), ("weight",))


def test_equal_listings_are_fitted_as_one_row_with_the_same_trees(spark, tmp_path):
    df, spec = _repeated(spark)
    together, apart = (fit_price_model(df, spec, TreeSettings(3, 2, 0.5), group=g) for g in (True, False))
    nodes = [tree_table(spark, m, str(tmp_path / n)).drop("impurity").orderBy("tree", "node").collect() for n, m in (("a", together), ("b", apart))]
    for a, b in zip(*nodes, strict=True):
        assert (a.feature, a.threshold, a.categories, a.rows) == (b.feature, b.threshold, b.categories, b.rows)
        assert a.prediction == pytest.approx(b.prediction, abs=1e-9)
    raw = spark.read.parquet(str(tmp_path / "a/data")).where("nodeData.id = 0 and treeID = 0").first().nodeData
    assert raw.rawCount < 60 and raw.impurityStats[0] == 60


def test_extra_level_fits_where_each_level_has_one_kind_of_listing(spark):
    df = spark.createDataFrame([("A", 1, 10), ("A", 1, 12), ("B", 1, 30)], "shop STRING, weight INT, price INT")
    model = fit_price_model(df, FeatureSpec("price", ("shop",), ("weight",)), TreeSettings(1, 1, max_bins=2), "keep")
    assert sorted(r.prediction for r in model.predict(df).collect()) == pytest.approx([11, 11, 30])


def _walk(nodes, row):
    total = 0.0
    for tree in sorted({n["tree"] for n in nodes}):
        by_id = {n["node"]: n for n in nodes if n["tree"] == tree}
        n = by_id[0]
        while not n["is_leaf"]:
            v = row[n["feature"]]
            left = v in n["categories"] if n["categories"] is not None else v <= n["threshold"]
            n = by_id[n["left_child"] if left else n["right_child"]]
        total += n["tree_weight"] * n["prediction"]
    return total


def test_brand_breakdown_matches_predictions(spark, small_dir):
    from tabreg.plans import listings

    preds = listings.holdout_predictions(spark, small_dir).toPandas()
    preds["sq"] = (preds["price"].astype(float) - preds["prediction"]) ** 2
    preds["brand"] = preds["brand"].fillna("<null>")
    expected = preds.groupby("brand").agg(n=("sq", "size"), mse=("sq", "mean"))
    got = listings.metrics_by_brand(spark, small_dir).toPandas()
    got["brand"] = got["brand"].fillna("<null>")
    got = got.set_index("brand")
    assert sorted(got.index) == sorted(expected.index)
    assert got["share"].sum() == pytest.approx(1.0)
    for brand, row in expected.iterrows():
        assert got.loc[brand, "n"] == row["n"]
        assert got.loc[brand, "rmse"] == pytest.approx(math.sqrt(row["mse"]))
        assert got.loc[brand, "share"] == pytest.approx(row["n"] / len(preds))


def test_exported_trees_name_the_extra_level_and_reproduce_predictions(spark, tmp_path):
    spec = FeatureSpec(label="price", categorical=("metal",), numeric=("weight",))
    df = spark.createDataFrame(
        [(m, w, p + 3 * w) for m, p in (("gold", 90), ("tin", 10), (None, 50)) for w in range(8)], "metal STRING, weight INT, price INT"
    )
    model = fit_price_model(df, spec, TreeSettings(max_iter=2, max_depth=3), handle_invalid="keep")
    nodes = {(r.tree, r.node): r for r in tree_table(spark, model, str(tmp_path / "trees")).collect()}
    assert any(OTHER_LEVEL in (r.categories or ()) for r in nodes.values())

    def predict(row):
        total = 0.0
        for tree in {t for t, _ in nodes}:
            at = nodes[tree, 0]
            while not at.is_leaf:
                left = (row.metal or OTHER_LEVEL) in at.categories if at.categories else row.weight <= at.threshold
                at = nodes[tree, at.left_child if left else at.right_child]
            total += at.tree_weight * at.prediction
        return total

    for row in model.predict(df, "keep").collect():
        assert row.prediction == pytest.approx(predict(row))
