"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabreg.conf import make_folder

#: Time between two looks at a run's progress; far shorter than 100 batches take.
POLL_SECONDS = 0.2


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New parquet files landing in ``folder``, each read once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish and surface its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def counted(rows: DataFrame) -> DataFrame:
    """``rows`` with their number in each micro-batch's progress report."""
    return rows.observe("counted", F.count(F.lit(1)).alias("rows"))


def run_recorded(spark: SparkSession, query: StreamingQuery, folder: str) -> None:
    """Like ``run_available``, and write the rows and times of every micro-batch
    to ``folder`` while the run goes on.

    A run remembers only its latest batches (as many as
    ``spark.sql.streaming.numRecentProgressUpdates`` says), so they are fetched
    several times a second.  Should some be forgotten before that, the run
    still finishes, and then an error says so.
    """
    make_folder(spark, folder)
    remembered = int(spark.conf.get("spark.sql.streaming.numRecentProgressUpdates"))
    latest: tuple[str, int] | None = None
    complete, ended = True, False
    while not ended:
        try:
            ended = query.awaitTermination(POLL_SECONDS)
        finally:
            # also what a failing run finished before its error
            reports, met = _reports_after(query, latest)
            follows = latest is not None and reports and reports[0]["batchId"] <= latest[1] + 1
            complete = complete and (met or follows or len(reports) < remembered)
            if reports:
                latest = reports[-1]["timestamp"], reports[-1]["batchId"]
                _write_lines(spark, f"{folder}/{query.runId}-{latest[1]:012d}-{uuid.uuid4().hex}.json", reports)
    if not complete:
        raise RuntimeError(f"some batches of run {query.runId} ended without a record of their times; raise spark.sql.streaming.numRecentProgressUpdates")


def _reports_after(query: StreamingQuery, latest: tuple[str, int] | None) -> tuple[list[dict], bool]:
    """The progress reports after the one known as ``latest``, oldest first, and
    whether that one is still remembered."""
    found: list[dict] = []
    # the Java objects: only new reports are fetched
    for progress in reversed(query._jsq.recentProgress()):
        if (progress.timestamp(), progress.batchId()) == latest:
            return found[::-1], True
        found.append(json.loads(progress.json()))
    return found[::-1], False


def _write_lines(spark: SparkSession, path: str, rows: list[dict]) -> None:
    """Write rows as JSON lines to a new file in shared storage."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray("".join(json.dumps(row) + "\n" for row in rows), "utf-8"))
    finally:
        out.close()


def batch_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and seconds of each micro-batch that ``run_recorded`` wrote to
    ``folder``, to size triggers.  Runs are numbered from 0 by their start.

    Spark counts an input row once for every time the query reads it; where a
    stream is ``counted``, its own count stands.
    """
    schema = (
        "runId string, timestamp string, batchId long, numInputRows long, "
        "durationMs struct<addBatch: long, triggerExecution: long>, observedMetrics struct<counted: struct<rows: long>>"
    )
    reports = spark.read.schema(schema).json(folder)
    # one row per run
    runs = reports.groupBy("runId").agg(F.min("timestamp").alias("start"))
    numbered = runs.select("runId", (F.row_number().over(Window.orderBy("start", "runId")) - 1).alias("run"))

    def seconds(part: str) -> Column:
        return F.coalesce(F.col(f"durationMs.{part}"), F.lit(0)) / 1000

    return reports.where("numInputRows > 0").join(F.broadcast(numbered), "runId").select(
        "run",
        F.col("batchId").alias("batch"),
        F.coalesce("observedMetrics.counted.rows", "numInputRows").alias("rows"),
        seconds("addBatch").alias("scoring_seconds"),
        seconds("triggerExecution").alias("total_seconds"),
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's output tagged with its batch id.  A replayed
    batch appends the same rows again; readers collapse them."""
    df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def latest_per_key(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """For upsert-style batch outputs: each key's values from its latest
    batch (copies from a replayed batch are identical)."""
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return df.groupBy(key).agg(latest.alias("v")).select(key, *[F.col(f"v.{c}").alias(c) for c in values])
