"""Jobs without reference SQL, by the laws that tie their results together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tabreg.operators.model import PriceModel
from tabreg.plans import listings, scoring


def test_held_out_reports_agree(spark, small_dir):
    total = listings.holdout_metrics(spark, small_dir).first()
    curve = listings.learning_curve(spark, small_dir).orderBy("trees").collect()
    assert [r.trees for r in curve] == list(range(1, 21))
    assert (curve[-1].n, curve[-1].rmse) == (total.n, pytest.approx(total.rmse))
    shops = listings.metrics_by_shop(spark, small_dir).collect()
    assert sum(r.n for r in shops) == total.n
    assert sum(r.n * r.rmse**2 for r in shops) == pytest.approx(total.n * total.mse)
    worst = listings.worst_predictions(spark, small_dir).collect()
    errors = [r.abs_error for r in worst]
    assert len(worst) == 20 and errors == sorted(errors, reverse=True)
    assert errors[0] == pytest.approx(listings.holdout_predictions(spark, small_dir).select(F.max(F.abs(F.col("price") - F.col("prediction")))).first()[0])


def test_later_months_are_scored_once(spark, small_dir):
    got = listings.time_split_drift(spark, small_dir).orderBy("month").collect()
    assert [r.month.month for r in got] == [7, 8, 9, 10, 11, 12]
    later = listings.usable_rows(listings.prices(spark, small_dir)).where("listed_at >= '2026-07-01'").count()
    assert 0.9 * later <= sum(r.n for r in got) <= later


def test_saved_models_predict_the_same(spark, small_dir, tmp_path):
    got = listings.model_save_reload(spark, small_dir).first()
    assert got.max_abs_diff == 0 and got.same_vocabulary and got.n > 0
    described = scoring.train_full_model(spark, small_dir, f"{tmp_path}/model").orderBy("slot").collect()
    assert [r.feature for r in described] == ["material", "shape", "brand", "shop", "weight"]
    assert PriceModel.load(f"{tmp_path}/model").labels["shop"] and described[3].levels == len(PriceModel.load(f"{tmp_path}/model").labels["shop"])


def test_explicit_settings_on_the_japanese_export(spark, small_dir):
    predicted = scoring.holdout_predictions_explicit_ja(spark, small_dir)
    metrics = scoring.holdout_metrics_explicit_ja(spark, small_dir).first()
    assert predicted.count() == metrics.n
    assert predicted.select(F.avg(F.abs(F.col("price") - F.col("prediction")))).first()[0] == pytest.approx(metrics.mae)


def test_exported_trees_are_whole(spark, small_dir):
    trees = scoring.gbt_model_trees(spark, small_dir)
    nodes = {(r.tree, r.node): r for r in trees.collect()}
    assert {t for t, _ in nodes} == set(range(20))
    for (tree, _), r in nodes.items():
        if not r.is_leaf:
            assert nodes[tree, r.left_child].rows + nodes[tree, r.right_child].rows == r.rows
            assert (r.threshold is None) != (r.categories is None)


def test_quantiles_are_near_the_exact_ones(spark, small_dir):
    got = listings.price_quantiles_approx(spark, small_dir).collect()
    prices = sorted(r.price for r in listings.prices(spark, small_dir).where("price is not null").collect())
    for r in got:
        share, value = r[0], r[1]
        assert prices[max(0, int((share - 0.01) * len(prices)))] <= value <= prices[min(len(prices) - 1, int((share + 0.01) * len(prices)))]


def test_spelling_variants_fold_to_one_form(spark, small_dir):
    rows = listings.category_spelling_variants(spark, small_dir).collect()
    assert rows and all(r.spellings > 1 and r.folded == r.folded.strip().lower() for r in rows)
