"""Jobs that question the deployed model: other regressors on the same rows,
and monthly retraining against keeping the old model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.conf import job_dir
from tabreg.functions.time import utc_month
from tabreg.operators.metrics import regression_metrics
from tabreg.operators.model import DEFAULT_SETTINGS, PriceModel, fit_price_model, spread
from tabreg.operators.validation import usable_rows
from tabreg.plans.listings import usable_split
from tabreg.sources.tables import read_table
from tabreg.spec import LISTING_SPEC, FeatureSpec

#: Months from here on are scored; the old model knows what arrived before.
FIRST_MONTH = date(2026, 7, 1)
#: Months whose models are fitted side by side.
FITS_AT_ONCE = 3


def linear_pipeline(spec: FeatureSpec) -> Pipeline:
    """Least squares without penalty on an intercept, the numbers and an
    indicator per category level but each column's last."""
    flags = [f"{c}Flags" for c in spec.categorical]
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=list(spec.index_cols), outputCols=flags),
            VectorAssembler(inputCols=[*spec.numeric, *flags], outputCol="terms"),
            LinearRegression(featuresCol="terms", labelCol=spec.label, regParam=0.0),
        ]
    )


def compare_regressors(spark: SparkSession, base: str) -> DataFrame:
    """Held-out errors of a linear model, a random forest and boosted trees,
    all fitted on the keyed 70% of usable listings."""
    train, test = usable_split(spark, base)
    boosted = fit_price_model(train, LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="skip")
    rows = boosted.features(spread(train.select(*LISTING_SPEC.required))).persist(StorageLevel.MEMORY_AND_DISK)
    forest = RandomForestRegressor(
        labelCol=LISTING_SPEC.label, numTrees=DEFAULT_SETTINGS.max_iter, maxDepth=DEFAULT_SETTINGS.max_depth, maxBins=boosted.bins, seed=0
    )
    models = {"linear": linear_pipeline(LISTING_SPEC).fit(rows), "forest": forest.fit(rows), "boosted": boosted.trees}
    rows.unpersist()
    held_out = boosted.features(test, "skip")
    scores = [
        regression_metrics(model.transform(held_out), metrics=("n", "rmse", "mae", "r2")).select(F.lit(name).alias("model"), "*")
        for name, model in models.items()
    ]
    return reduce(DataFrame.unionByName, scores)


def monthly_retraining(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Retrain at the start of every month on the listings that had arrived,
    and score the month with that model and with the first one.

    Models are saved as ``<out>/month=<first day>`` and loaded again to
    score.  Rows with a category that the first model lacks are left out.
    """
    out = out or job_dir(spark, "monthly_retraining")
    usable = usable_rows(read_table(spark, base, "gem_prices"))
    rows = usable.withColumn("month", utc_month("listed_at").cast("date")).where(F.col("month") >= F.lit(FIRST_MONTH))
    # calendar months: a handful
    months = sorted(r[0] for r in rows.select("month").distinct().collect())

    def retrain(month: date) -> tuple[date, int]:
        start = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
        known = usable.where(F.col("ingested_at") < F.lit(start))
        fit_price_model(known, LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="skip").save(f"{out}/month={month}")
        return month, known.count()

    # fits alone leave cores idle between their many short passes
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        trained = dict(pool.map(retrain, sorted({FIRST_MONTH, *months})))

    old = PriceModel.load(f"{out}/month={FIRST_MONTH}")

    def errors(month: date) -> DataFrame:
        new = PriceModel.load(f"{out}/month={month}")
        scored = new.predict(old.predict(rows.where(F.col("month") == F.lit(month))).withColumnRenamed("prediction", "old"))

        def rmse(prediction: str) -> Column:
            return F.sqrt(F.avg((F.col(LISTING_SPEC.label) - F.col(prediction)) ** 2))

        return scored.groupBy("month").agg(
            F.lit(trained[month]).cast("long").alias("n_train"), F.count("*").alias("n"), rmse("old").alias("old_rmse"), rmse("prediction").alias("new_rmse")
        )

    none = spark.createDataFrame([], "month DATE, n_train BIGINT, n BIGINT, old_rmse DOUBLE, new_rmse DOUBLE")
    return reduce(DataFrame.unionByName, map(errors, months), none)
