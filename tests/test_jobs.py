"""Jobs over the priced listings, checked by the laws their results obey."""

from __future__ import annotations

from math import sqrt

import pytest
from pyspark.sql import functions as F
from tabreg.operators.indexing import join_codes, vocabulary_table
from tabreg.operators.trees import gain_importances
from tabreg.plans import listings, model_choice, scoring
from tabreg.sources.exports import read_export_files
from tabreg.spec import LISTING_SPEC


def test_codes_of_a_column_with_very_many_levels(spark):
    df = spark.range(120_000).select(F.concat(F.lit("v"), F.lpad("id", 6, "0")).alias("x")).union(spark.createDataFrame([("v000007",), (None,)], "x string"))
    coded = join_codes(df, vocabulary_table(df, ["x"]), ["x"])
    assert coded.count() == 120_001
    assert coded.where("x = 'v000007'").select("x_code").distinct().first()[0] == 0
    assert coded.select("x_code").distinct().count() == 120_000


def test_export_lines_with_stray_and_very_many_quotes(spark, tmp_path):
    """Made-up export lines with unusual quoting."""
    lines = ["id,brand", '1,5" Band', '2,"a,b ""c"""', "3," + '""' * 40_000, "4,x\r\r", '"",']
    folder = tmp_path / "export_id=1"
    folder.mkdir()
    (folder / "a.csv").write_bytes("\n".join(lines).encode())
    got = {r.line_no: r for r in read_export_files(spark, str(tmp_path)).collect()}
    assert got[2].fields == ["1", '5" Band']
    assert got[3].fields == ["2", 'a,b "c"']
    assert len(got[4].fields) == 2 and len(got[4].fields[1]) == 39_999
    assert got[5].fields == ["4", "x\r"]
    assert got[6].fields == ["", ""]


def test_random_split_keeps_both_sides(spark, small_dir, tmp_path):
    out = f"{tmp_path}/sides"
    sizes = {r["side"]: r["rows"] for r in listings.random_split(spark, small_dir, out).collect()}
    kept = spark.read.parquet(out)
    n = listings.prices(spark, small_dir).count()
    assert kept.count() == n == sum(sizes.values())
    assert abs(sizes["train"] - 0.7 * n) <= 4 * sqrt(n * 0.7 * 0.3)


def test_importances_weigh_trees_alike(spark, small_dir):
    nodes = spark.createDataFrame(
        [(0, False, 0, 2.0, 10), (0, False, 1, 1.0, 20), (0, True, None, None, 5), (1, False, 1, 0.5, 8)],
        "tree int, is_leaf boolean, feature_index int, gain double, rows long",
    )
    got = [r.importance for r in gain_importances(spark, nodes, ("a", "b", "c")).orderBy("slot").collect()]
    assert got == pytest.approx([0.25, 0.75, 0.0])
    job = listings.feature_importances(spark, small_dir).orderBy("slot").collect()
    assert [r.feature for r in job] == list(LISTING_SPEC.features)
    assert sum(r.importance for r in job) == pytest.approx(1)


def test_a_saved_model_scores_new_listings(spark, small_dir, tmp_path):
    scoring.train_full_model(spark, small_dir, f"{tmp_path}/model")
    scored = scoring.score_unpriced_batch(spark, small_dir, f"{tmp_path}/model", f"{tmp_path}/out")
    new = spark.read.parquet(f"{small_dir}/gem_unpriced.parquet")
    assert scored.count() == new.where("weight is not null").count()
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == new.where("weight is null").count()


def test_regressors_are_compared_on_the_same_rows(spark, small_dir):
    rows = {r.model: r for r in model_choice.compare_regressors(spark, small_dir).collect()}
    assert set(rows) == {"linear", "forest", "boosted"} and len({r.n for r in rows.values()}) == 1
    assert all(r.mae <= r.rmse for r in rows.values())


def test_retraining_starts_from_the_old_model(spark, small_dir, tmp_path):
    rows = model_choice.monthly_retraining(spark, small_dir, str(tmp_path / "models")).orderBy("month").collect()
    assert rows[0].old_rmse == pytest.approx(rows[0].new_rmse)
    assert [r.n_train for r in rows] == sorted(r.n_train for r in rows)
    assert {p.name for p in (tmp_path / "models").iterdir()} == {f"month={r.month}" for r in rows}
