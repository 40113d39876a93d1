"""Jobs over the priced listings (``gem_prices``) and their companions.

Model jobs share one recipe: usable rows (no null feature or label,
repeats kept), a keyed 70/30 split by ``md5('0:' || id)``, vocabularies and
trees fitted on the training side only, and test rows with a category the
training side lacks left out of scoring.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.conf import job_dir
from tabreg.functions.keys import fold_of
from tabreg.functions.time import utc_month
from tabreg.operators import comparables, profiling

from tabreg.operators.assembly import assembler, features_array, fit_feature_pipeline
from tabreg.operators.current import current_rows
from tabreg.operators.indexing import indexer_labels, join_codes, vocabulary_table
from tabreg.operators.metrics import regression_metrics
from tabreg.operators.model import DEFAULT_SETTINGS, PriceModel, TreeSettings, fit_price_model
from tabreg.operators.splitting import keyed_sides, train_test_split
from tabreg.operators.trees import gain_importances, tree_table
from tabreg.operators.validation import quarantine, usable_rows
from tabreg.sources.tables import read_table
from tabreg.spec import LISTING_COLUMNS, LISTING_SPEC

CATEGORIES = LISTING_SPEC.categorical
LISTING_TABLES = ("gem_prices", "gem_prices_ja", "gem_unpriced")


def prices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gem_prices")


def usable_split(spark: SparkSession, base: str, table: str = "gem_prices") -> tuple[DataFrame, DataFrame]:
    """Usable rows of ``table`` split by key hash into (train, test)."""
    usable = usable_rows(read_table(spark, base, table))
    train, test = train_test_split(usable, (0.7, 0.3), seed=0, key="id")
    return train, test


def default_holdout(spark: SparkSession, base: str, settings: TreeSettings = DEFAULT_SETTINGS,
                    table: str = "gem_prices") -> tuple[PriceModel, DataFrame]:
    """Fit on the training side; return the model and its scored test rows."""
    train, test = usable_split(spark, base, table)
    model = fit_price_model(train, LISTING_SPEC, settings, handle_invalid="skip")
    return model, model.predict(test, handle_invalid="skip")


# ---------------------------------------------------------------- loading


def listings_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` listings by id (then listing and arrival time)."""
    df = prices(spark, base)
    order = ["id", "listed_at", "ingested_at", "material", "shape", "weight", "brand", "shop", "price"]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n).select(*LISTING_COLUMNS)


def listing_validation(spark: SparkSession, base: str) -> DataFrame:
    """Write usable rows and the quarantine of unusable rows (with reasons)
    as tables; return the quarantine."""
    df = prices(spark, base)
    out = job_dir(spark, "listing_validation")
    usable_rows(df).write.parquet(f"{out}/usable")
    quarantine(df).select("id", "listed_at", "reason").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# ---------------------------------------------------------------- splits


def keyed_split(spark: SparkSession, base: str) -> DataFrame:
    """Side of every distinct id under the keyed 70/30 split."""
    return keyed_sides(prices(spark, base), "id", 0.7, 0)


def _with_empty(sizes: DataFrame, group: str, groups: list, counts: tuple[str, ...]) -> DataFrame:
    """One row for each of ``groups``, with zeros where ``sizes`` has none."""
    every = sizes.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, groups))).alias(group))
    return every.join(sizes, group, "left").select(group, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def random_split(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Row-wise seeded 70/30 split, kept as one table partitioned by side;
    sizes of both sides, empty or not."""
    # One draw per row decides its side, so the sides cover the table whatever the partitioning.
    side = F.when(F.rand(0) < 0.7, "train").otherwise("test")
    out = out or f"{job_dir(spark, 'random_split')}/sides"
    rows = prices(spark, base).withColumn("side", side)
    rows.write.partitionBy("side").parquet(out)
    # an empty table leaves no files to take the columns from
    sides = spark.read.schema(rows.schema).parquet(out)
    return _with_empty(sides.groupBy("side").agg(F.count(F.lit(1)).alias("rows")), "side", ["train", "test"], ("rows",))


def kfold_assign(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Fold sizes (distinct ids and rows) of the keyed k-fold assignment, also
    of empty folds."""
    df = prices(spark, base).select("id", fold_of("id", k).alias("fold"))
    per_id = df.groupBy("fold", "id").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_id.groupBy("fold").agg(F.count(F.lit(1)).alias("ids"), F.sum("n").alias("rows"))
    return _with_empty(sizes, "fold", list(range(k)), ("ids", "rows"))


# ---------------------------------------------------------------- encoding


def material_vocabulary(spark: SparkSession, base: str, column: str = "material") -> DataFrame:
    """Frequency-ordered vocabulary of one column over all rows."""
    return vocabulary_table(prices(spark, base), (column,)).select("label", "cnt", "code")


def category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each row with all four categories non-null, with its four codes."""
    df = prices(spark, base)
    return join_codes(df, vocabulary_table(df, CATEGORIES), CATEGORIES).select("id", *CATEGORIES, *[f"{c}_code" for c in CATEGORIES])


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each row with non-null features: id, price and the five-slot vector."""
    df = prices(spark, base)
    rows = usable_rows(df, label=False)
    coded = join_codes(rows, vocabulary_table(df, CATEGORIES), CATEGORIES, suffix="Index")
    feats = assembler(LISTING_SPEC).transform(coded)
    return feats.select("id", "price", features_array().alias("features"))


def feature_encoder_apply(spark: SparkSession, base: str) -> DataFrame:
    """Fit encoders on usable training rows; apply them unchanged to new
    listings with non-null weight (null or unseen categories get the extra
    code).  The fitted encoders are saved for reuse."""
    train, _ = usable_split(spark, base)
    encoder = fit_feature_pipeline(train, LISTING_SPEC, handle_invalid="keep")
    indexer = encoder.stages[0]
    path = f"{job_dir(spark, 'feature_encoder')}/encoder"
    encoder.write().save(path)
    encoder = PipelineModel.load(path)
    new = read_table(spark, base, "gem_unpriced").where(F.col("weight").isNotNull())
    unseen = sum(
        (F.col(f"{c}Index") == float(len(labels))).cast("int") for c, labels in indexer_labels(indexer).items()
    )
    return encoder.transform(new).select("id", features_array().alias("features"), unseen.cast("int").alias("unseen"))


# ---------------------------------------------------------------- holdout model


def holdout_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Default model's predictions for the scored test rows."""
    _, scored = default_holdout(spark, base)
    return scored.select(*LISTING_COLUMNS, "prediction")


def holdout_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Default model's held-out n, rmse, mse, r2, mae."""
    _, scored = default_holdout(spark, base)
    return regression_metrics(scored)


def metrics_by_shop(spark: SparkSession, base: str) -> DataFrame:
    """Held-out errors per raw shop value."""
    _, scored = default_holdout(spark, base)
    return regression_metrics(scored, by=("shop",), metrics=("n", "rmse", "mae", "mean_label")).withColumnRenamed(
        "mean_label", "mean_price"
    )


def metrics_by_brand(spark: SparkSession, base: str) -> DataFrame:
    """Held-out errors per raw brand value, with each brand's share of rows."""
    _, scored = default_holdout(spark, base)
    # written, so that the model scores once for the errors and their total
    out = f"{job_dir(spark, 'metrics_by_brand')}/errors"
    regression_metrics(scored, by=("brand",), metrics=("n", "rmse", "mae")).write.parquet(out)
    per = spark.read.parquet(out)
    total = per.agg(F.sum("n")).first()[0]
    return per.select("brand", "n", "rmse", "mae", (F.col("n") / F.lit(total)).alias("share"))


def worst_predictions(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` scored test rows with the largest absolute error."""
    _, scored = default_holdout(spark, base)
    err = F.abs(F.col("price").cast("double") - F.col("prediction"))
    return (
        scored.withColumn("abs_error", err)
        .orderBy(F.desc("abs_error"), F.asc("id"), F.asc("listed_at"))
        .limit(k)
        .select("id", "listed_at", "material", "shape", "weight", "brand", "shop", "price", "prediction", "abs_error")
    )


def learning_curve(spark: SparkSession, base: str) -> DataFrame:
    """Held-out rmse and mse after 1..20 trees of the default model."""
    train, test = usable_split(spark, base)
    model = fit_price_model(train, LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="skip")
    feats = model.features(test, "skip")
    n = feats.count()
    mses = list(model.trees.evaluateEachIteration(feats, "squared"))
    rows = [(t + 1, n, float(m) ** 0.5, float(m)) for t, m in enumerate(mses)]
    return spark.createDataFrame(rows, "trees INT, n BIGINT, rmse DOUBLE, mse DOUBLE")


def feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Normalized gain importance of each feature slot of the default model,
    every tree counting alike."""
    train, _ = usable_split(spark, base)
    model = fit_price_model(train, LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="skip")
    return gain_importances(spark, tree_table(spark, model, f"{job_dir(spark, 'feature_importances')}/trees"), LISTING_SPEC.features)


def time_split_drift(spark: SparkSession, base: str, cut: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Train on listings before ``cut``; monthly (UTC) errors after it."""
    usable = usable_rows(prices(spark, base))
    cut_ts = F.lit(cut)
    train = usable.where(F.col("listed_at") < cut_ts)
    test = usable.where(F.col("listed_at") >= cut_ts)
    model = fit_price_model(train, LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="skip")
    scored = model.predict(test, "skip").withColumn("month", utc_month("listed_at"))
    return regression_metrics(scored, by=("month",), metrics=("n", "rmse", "mae"))


def mean_baseline_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The training mean as the prediction for every test row."""
    train, test = usable_split(spark, base)
    # The mean is one scalar from one aggregate row.
    mean = F.lit(train.agg(F.avg(F.col("price").cast("double"))).first()[0]).cast("double")
    scored = test.withColumn("prediction", mean)
    m = regression_metrics(scored, metrics=("n", "rmse", "mse", "mae", "r2"))
    return m.select("n", mean.alias("train_mean"), "rmse", "mse", "mae", "r2")


def model_save_reload(spark: SparkSession, base: str) -> DataFrame:
    """Save the default model, reload it, and compare both on the test rows."""
    train, test = usable_split(spark, base)
    model = fit_price_model(train, LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="skip")
    path = model.save(f"{job_dir(spark, 'model_save_reload')}/model")
    reloaded = PriceModel.load(path)
    same_vocab = model.labels == reloaded.labels
    # Score each row with both models in one projection: no join needed.
    first = model.predict(test, "skip").withColumnRenamed("prediction", "a")
    both = reloaded.transform(first, "skip").withColumnRenamed("prediction", "b")
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_diff"),
    ).select("n", F.coalesce("max_abs_diff", F.lit(0.0)).alias("max_abs_diff"), F.lit(same_vocab).alias("same_vocabulary"))


# ---------------------------------------------------------------- profiles


def _listing_tables(spark: SparkSession, base: str, names=LISTING_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.null_profile(_listing_tables(spark, base))


def price_by_category(spark: SparkSession, base: str) -> DataFrame:
    return profiling.label_by_category(prices(spark, base), CATEGORIES, "price")


def repeated_listings(spark: SparkSession, base: str) -> DataFrame:
    return profiling.repeated_keys(prices(spark, base))


def arrival_delay_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.arrival_delays(_listing_tables(spark, base, ("gem_prices", "gem_unpriced")))


def comparable_listings(spark: SparkSession, base: str) -> DataFrame:
    """The five most similar current priced listings for every new listing."""
    return comparables.comparable_listings(current_rows(read_table(spark, base, "gem_unpriced")), current_rows(prices(spark, base)))


def price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    probs = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
    return profiling.approx_quantiles(prices(spark, base), "price", probs, accuracy=10_000)


def category_cardinality_approx(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_cardinality(_listing_tables(spark, base), CATEGORIES, rsd=0.01)


def category_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    return profiling.spelling_variants(_listing_tables(spark, base, ("gem_prices", "gem_prices_ja")), CATEGORIES)


def bins_required(spark: SparkSession, base: str, max_bins: int = 32) -> DataFrame:
    tables = {n: usable_rows(df) for n, df in _listing_tables(spark, base, ("gem_prices", "gem_prices_ja")).items()}
    return profiling.bins_required(tables, CATEGORIES, max_bins)


def unseen_categories(spark: SparkSession, base: str) -> DataFrame:
    train, _ = usable_split(spark, base)
    return profiling.unseen_values(train, read_table(spark, base, "gem_unpriced"), CATEGORIES)


def rare_fold_categories(spark: SparkSession, base: str) -> DataFrame:
    return profiling.single_fold_values(usable_rows(prices(spark, base)), CATEGORIES)


def ja_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return vocabulary_table(read_table(spark, base, "gem_prices_ja"), CATEGORIES)
