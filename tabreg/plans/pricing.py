"""Jobs around suggested prices: what they are made of, how far they can be
trusted, and models for categories with very many values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.conf import job_dir
from tabreg.functions.keys import fold_of
from tabreg.operators.explanations import explain_prices
from tabreg.operators.model import DEFAULT_SETTINGS, PriceModel, fit_price_model
from tabreg.operators.ranges import fit_ranges
from tabreg.operators.target_means import fit_target_means
from tabreg.plans.listings import usable_split
from tabreg.plans.scoring import fit_full_model
from tabreg.sources.tables import read_table
from tabreg.spec import LISTING_SPEC, FeatureSpec


def wide_category_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Price every held-out listing by trees of 32 bins that see each category
    as its mean price, so brands may have any number of values.

    The training rows with their means, the means themselves and the model are
    written under the new folder ``out``.
    """
    out = out or job_dir(spark, "wide_category_model")
    train, test = usable_split(spark, base)
    means = fit_target_means(train, f"{out}/means")
    means.encode_training(train).write.parquet(f"{out}/training")
    spec = FeatureSpec(categorical=(), numeric=(*means.columns, "weight"))
    model = fit_price_model(spark.read.parquet(f"{out}/training"), spec, DEFAULT_SETTINGS, strict_bins=True)
    model.save(f"{out}/model")
    return model.predict(means.encode(test)).select("id", "price", "weight", *means.columns, "prediction")


def price_explanations(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Every new listing's suggested price, split into the average price and
    what each feature adds to it or takes from it.

    The model is the one saved in ``model_path``; without a path it is fitted
    on all usable priced listings first.
    """
    out = job_dir(spark, "price_explanations")
    model = PriceModel.load(model_path) if model_path else fit_full_model(spark, base, f"{out}/model")
    new = read_table(spark, base, "gem_unpriced").where(F.col("weight").isNotNull())
    explained = explain_prices(model, new, f"{out}/trees")
    return explained.select("id", "listed_at", "base", *[f"{f}_effect" for f in LISTING_SPEC.features], "prediction")


def price_ranges(spark: SparkSession, base: str) -> DataFrame:
    """A range for every held-out and every new listing that holds nine of ten
    true prices.

    A third of the training ids is kept from the trees; their errors there set
    the ranges.
    """
    train, test = usable_split(spark, base)
    kept = fold_of("id") == 0
    model = fit_price_model(train.where(~kept), LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="keep")
    ranges = fit_ranges(model.predict(train.where(kept), "keep"))
    new = read_table(spark, base, "gem_unpriced").where(F.col("weight").isNotNull()).withColumn("price", F.lit(None).cast("int"))
    columns = ["id", "listed_at", "price", *LISTING_SPEC.features]
    scored = model.predict(test.select(*columns).union(new.select(*columns)), "keep")
    return ranges.add(scored).select("id", "listed_at", "price", "low", "prediction", "high")
