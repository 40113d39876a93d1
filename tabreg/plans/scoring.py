"""Fit-once, score-many jobs: the full model that scoring jobs load, batch
scoring of new listings, the exported tree table and the Japanese export's
explicit-settings holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.conf import job_dir
from tabreg.operators.metrics import regression_metrics
from tabreg.operators.model import DEFAULT_SETTINGS, EXPLICIT_SETTINGS, PriceModel, fit_price_model
from tabreg.operators.trees import tree_table
from tabreg.operators.tuning import load_grid
from tabreg.operators.validation import usable_rows
from tabreg.plans.listings import usable_split
from tabreg.sources.tables import read_table
from tabreg.spec import LISTING_COLUMNS, LISTING_SPEC


def fit_full_model(spark: SparkSession, base: str, path: str) -> PriceModel:
    """Fit vocabularies and default trees on all usable priced listings, with
    an extra code for null or unseen categories at scoring, and save them."""
    usable = usable_rows(read_table(spark, base, "gem_prices"))
    model = fit_price_model(usable, LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="keep")
    model.save(path)
    return model


def score_new_listings(model: PriceModel, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score rows whose numeric features are present; the rest form the
    quarantine.  Null or unseen categories take the extra code and are
    counted in ``unseen``."""
    has_numbers = F.lit(True)
    for c in model.spec.numeric:
        has_numbers = has_numbers & F.col(c).isNotNull()
    scored = model.transform(new.where(has_numbers), "keep").withColumn("unseen", model.unseen_count())
    quarantined = new.where(~has_numbers)
    return scored, quarantined


def train_full_model(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Save the full model in the new folder ``path`` (default: one of the
    job's own), reload it, and describe its feature slots."""
    path = path or f"{job_dir(spark, 'full_model')}/model"
    fit_full_model(spark, base, path)
    model = PriceModel.load(path)
    rows_used = usable_rows(read_table(spark, base, "gem_prices")).count()
    rows = []
    for slot, feature in enumerate(model.spec.features):
        levels = len(model.labels[feature]) if feature in model.labels else None
        rows.append((slot, feature, levels, rows_used))
    return spark.createDataFrame(rows, "slot INT, feature STRING, levels BIGINT, rows_used BIGINT")


def score_unpriced_batch(
    spark: SparkSession, base: str, model_path: str | None = None, out: str | None = None
) -> DataFrame:
    """Price every new listing; write the scored table and the quarantine of
    rows without a weight under the new folder ``out``.

    The model is the one that ``train_full_model`` saved in ``model_path``;
    without a path it is fitted first.
    """
    out = out or job_dir(spark, "score_unpriced_batch")
    model = PriceModel.load(model_path) if model_path else fit_full_model(spark, base, f"{out}/model")
    scored, quarantined = score_new_listings(model, read_table(spark, base, "gem_unpriced"))
    scored.select("id", "listed_at", "unseen", "prediction").write.parquet(f"{out}/scored")
    quarantined.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/scored")


def gbt_model_trees(spark: SparkSession, base: str) -> DataFrame:
    """The default holdout model's trees, one row per node."""
    train, _ = usable_split(spark, base)
    model = fit_price_model(train, LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="skip", group=False)
    return tree_table(spark, model, f"{job_dir(spark, 'gbt_model_trees')}/trees")


def _explicit_ja(spark: SparkSession, base: str) -> DataFrame:
    settings = load_grid(read_table(spark, base, "param_grids"), "explicit")[0].settings
    train, test = usable_split(spark, base, "gem_prices_ja")
    model = fit_price_model(train, LISTING_SPEC, settings, handle_invalid="skip")
    return model.predict(test, "skip")


def holdout_metrics_explicit_ja(spark: SparkSession, base: str) -> DataFrame:
    """Explicit-settings trees on the Japanese export: held-out n, rmse, mae."""
    return regression_metrics(_explicit_ja(spark, base), metrics=("n", "rmse", "mae"))


def holdout_predictions_explicit_ja(spark: SparkSession, base: str) -> DataFrame:
    """Explicit-settings trees on the Japanese export: held-out predictions."""
    return _explicit_ja(spark, base).select(*LISTING_COLUMNS, "prediction")
