"""What is known of each listing while listings stream in: its current row, its
price history, and whether it has gone stale.

Nothing is dropped for being late: every micro-batch is reduced and appended,
and readers reduce what is there.  A row may arrive any time later, and a
replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.operators.current import current_rows, listed_versions
from tabreg.streaming.common import parquet_stream, run_available
from tabreg.streaming.snapshots import ReducedTable


def _keep_reduced(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str, files: int | None, reduce: Callable[[DataFrame], DataFrame]
) -> None:
    query = (
        parquet_stream(spark, source, schema, files)
        .writeStream.foreachBatch(ReducedTable(spark, table, reduce).append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def current_listings_stream(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Take in every file that landed in ``source`` since the last run, then stop."""
    _keep_reduced(spark, source, schema, table, checkpoint, max_files_per_trigger, current_rows)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every listing seen so far."""
    return ReducedTable(spark, table, current_rows).read()


def read_stale(spark: SparkSession, table: str, days: int = 90) -> DataFrame:
    """Current listings not re-listed for ``days`` days before the latest
    listing time seen so far: ``shop, id, listed_at, idle_days``."""
    current = read_current(spark, table).select("shop", "id", "listed_at")
    # the latest time of all is one value; a snapshot keeps every listing's latest row
    now = F.lit(current.agg(F.max(F.unix_micros("listed_at"))).first()[0])
    idle = F.floor((now - F.unix_micros("listed_at")) / F.lit(86_400_000_000)).cast("int")
    return current.withColumn("idle_days", idle).where(F.col("idle_days") >= days)


def stale_by_shop(stale: DataFrame) -> DataFrame:
    """How many stale listings each shop has, and the longest idle time."""
    return stale.groupBy("shop").agg(F.count(F.lit(1)).alias("listings"), F.max("idle_days").alias("longest_idle_days"))


def price_history_stream(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Take in every file that landed in ``source`` since the last run, then stop."""
    _keep_reduced(spark, source, schema, table, checkpoint, max_files_per_trigger, listed_versions)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version of every listing with the time from which and until which
    it held; the last one has no end."""
    versions = ReducedTable(spark, table, listed_versions).read()
    later = F.lead("listed_at").over(Window.partitionBy("id").orderBy("listed_at"))
    return versions.select(
        "id", F.col("listed_at").alias("valid_from"), later.alias("valid_to"), "material", "shape", "weight", "brand", "shop", "price"
    )


def at_time(history: DataFrame, when: object) -> DataFrame:
    """The version of each listing that held at a time."""
    when = F.lit(when)
    return history.where((F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when)))
