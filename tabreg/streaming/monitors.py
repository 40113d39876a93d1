"""Stateful monitors over listing streams.

Both keep one small aggregate per UTC day in the streaming state store
(three or four numbers per day), so state grows with the number of days,
not with rows.  Rows that arrive late update the day they belong to.  Each
micro-batch emits the days it changed (``update`` mode); the sink writes
them per batch id, so replays are idempotent, and readers take each day's
latest figures.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.keys import is_train
from tabreg.functions.time import utc_date
from tabreg.operators.indexing import indexer_labels, with_handle_invalid
from tabreg.operators.model import PriceModel
from tabreg.operators.validation import usable_condition
from tabreg.streaming.common import latest_per_key, parquet_stream, run_available, write_batch


def _run_update(agg: DataFrame, out: str, checkpoint: str) -> None:
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def error_monitor_stream(
    spark: SparkSession,
    model_path: str,
    source: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Daily held-out error of a fixed model over a stream of priced rows.

    Scores test-side rows (keyed split) that are usable and whose categories
    the model knows, grouped by the UTC day of ``listed_at``.
    """
    model = PriceModel.load(model_path)
    rows = parquet_stream(spark, source, schema, max_files_per_trigger)
    test = rows.where(~is_train("id") & usable_condition(model.spec))
    scored = model.transform(test, "skip")
    err = F.col(model.spec.label).cast("double") - F.col("prediction")
    agg = scored.groupBy(utc_date("listed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"), F.sum(F.abs(err)).alias("sae")
    )
    _run_update(agg, out, checkpoint)


def read_error_monitor(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(spark.read.parquet(out), "day", ["n", "sse", "sae"])
    return latest.select(
        "day", "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), (F.col("sae") / F.col("n")).alias("mae")
    )


def unseen_monitor_stream(
    spark: SparkSession,
    indexer: PipelineModel,
    source: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Per UTC arrival day: rows, rows with a category value the vocabularies
    lack, and rows with a null category.

    ``indexer`` holds the vocabularies: that of a deployed model
    (``PriceModel.load(path).indexer``) or one fitted by ``fit_indexer``.
    """
    rows = parquet_stream(spark, source, schema, max_files_per_trigger)
    coded = with_handle_invalid(indexer, "keep").transform(rows)
    unseen = F.lit(False)
    nulls = F.lit(False)
    for col, labels in indexer_labels(indexer).items():
        unseen = unseen | (F.col(col).isNotNull() & (F.col(f"{col}Index") == float(len(labels))))
        nulls = nulls | F.col(col).isNull()
    agg = coded.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(unseen, 1)).alias("unseen_rows"),
        F.count(F.when(nulls, 1)).alias("null_rows"),
    )
    _run_update(agg, out, checkpoint)


def read_unseen_monitor(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(out), "day", ["rows", "unseen_rows", "null_rows"])
