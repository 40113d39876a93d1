"""Continuous scoring of new listings with a fixed, saved model.

Each row is scored on its own (no state, no watermark), so late rows are
scored like any other.  Scored rows and the quarantine of rows without a
weight go to one parquet file sink partitioned by ``status``; the sink's
commit log and the source's offsets in the checkpoint make the output
exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.operators.model import PriceModel
from tabreg.streaming.common import counted, parquet_stream, run_available, run_recorded

SCORED_COLUMNS = ("id", "listed_at", "unseen", "prediction")


def scoring_frame(model: PriceModel, rows: DataFrame) -> DataFrame:
    """Scored rows (status 'scored') and quarantined rows (status
    'quarantine') of a batch or streaming DataFrame."""
    has_numbers = F.lit(True)
    for c in model.spec.numeric:
        has_numbers = has_numbers & F.col(c).isNotNull()
    scored = (
        model.transform(rows.where(has_numbers), "keep")
        .withColumn("unseen", model.unseen_count())
        .select(*rows.columns, "unseen", "prediction", F.lit("scored").alias("status"))
    )
    quarantined = rows.where(~has_numbers).select(
        *rows.columns,
        F.lit(None).cast("int").alias("unseen"),
        F.lit(None).cast("double").alias("prediction"),
        F.lit("quarantine").alias("status"),
    )
    return scored.unionByName(quarantined)


def score_stream(
    spark: SparkSession,
    model_path: str,
    source: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    timings: str | None = None,
) -> None:
    """Score every file that has landed in ``source`` since the last run and
    stop (``availableNow``).  Run it again to pick up newer files.  The rows and
    times of each micro-batch go to the folder ``timings`` if given."""
    model = PriceModel.load(model_path)
    rows = parquet_stream(spark, source, schema, max_files_per_trigger)
    query = (
        counted(scoring_frame(model, rows))
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    if timings:
        run_recorded(spark, query, timings)
    else:
        run_available(query)


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    """Committed scored rows of a scoring stream's output."""
    return spark.read.parquet(out).where(F.col("status") == "scored").select(*SCORED_COLUMNS)
