"""Jobs over a folder of shop CSV exports (``<folder>/export_id=<n>/<file>``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.conf import job_dir
from tabreg.operators.metrics import regression_metrics
from tabreg.operators.model import DEFAULT_SETTINGS, fit_price_model
from tabreg.operators.splitting import train_test_split
from tabreg.operators.validation import usable_rows
from tabreg.sources.exports import check_lines, inferred_schema, loaded_lines, parse_exports, read_export_files, reject_counts, rejected_lines
from tabreg.spec import LISTING_COLUMNS, LISTING_SPEC


def load_exports(spark: SparkSession, folder: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse every export under ``folder`` and write its lines once, under
    ``out``, in a part for loaded and one for rejected lines; return both."""
    out = out or job_dir(spark, "csv_load")
    status = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    checked = check_lines(read_export_files(spark, folder)).withColumn("status", status)
    checked.write.partitionBy("status").parquet(f"{out}/lines")
    lines = spark.read.schema(checked.schema).parquet(f"{out}/lines")
    return loaded_lines(lines.where("status = 'loaded'")), rejected_lines(lines.where("status = 'rejected'"))


def gem_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The typed listings loaded from all exports."""
    return load_exports(spark, folder)[0]


def csv_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines and exports per reason."""
    _, rejected = parse_exports(read_export_files(spark, folder))
    return reject_counts(rejected)


def csv_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type and nullability of each listing column across the exports."""
    return inferred_schema(read_export_files(spark, folder))


def exports_price_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """From raw files to prices: load all exports, fit default trees on the
    keyed 70% of their usable listings and price the other 30%.

    Empty categories count as missing.  Rejected lines stay under ``out`` with
    their reasons, beside the model, the priced rows and their error metrics.
    """
    out = out or job_dir(spark, "exports_price_model")
    loaded, _ = load_exports(spark, folder, out)
    filled = reduce(lambda a, b: a & b, [F.col(c) != "" for c in LISTING_SPEC.categorical])
    train, test = train_test_split(usable_rows(loaded).where(filled), (0.7, 0.3), seed=0, key="id")
    model = fit_price_model(train, LISTING_SPEC, DEFAULT_SETTINGS, handle_invalid="skip")
    model.save(f"{out}/model")
    priced = model.predict(test).select("export_id", "line_no", *LISTING_COLUMNS, "prediction")
    priced.write.parquet(f"{out}/priced")
    priced = spark.read.parquet(f"{out}/priced")
    regression_metrics(priced, metrics=("n", "rmse", "mse", "r2", "mae")).write.parquet(f"{out}/metrics")
    return priced
