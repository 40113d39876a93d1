"""Incremental loading of CSV exports as they land in a folder.

The file source remembers in its checkpoint which files it has read, so
each file is processed once across runs, and a file is never split across
micro-batches.  Files are read line by line; every micro-batch numbers
its lines per file split, as the batch loader does, checks them and
appends loaded and rejected lines to one table.  Lines are keyed by
(export_id, line_no), and those that the table already holds are left out,
so a replayed batch or an export that lands again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.conf import make_folder, many_folders
from tabreg.sources.exports import EXPORT_FILE_SCHEMA, check_lines, export_lines, loaded_lines, number_export_lines, rejected_lines
from tabreg.streaming.common import run_available

#: Exports whose lines share a folder of the table.
EXPORTS_PER_FOLDER = 1_000
#: Files read per micro-batch unless the caller says otherwise.
FILES_PER_BATCH = 5_000


def _append_new_lines(batch: DataFrame, table: str) -> None:
    folder = F.floor(F.col("export_id") / EXPORTS_PER_FOLDER).cast("long")
    # checked first: typed values are far smaller than parsed lines to shuffle
    checked = check_lines(number_export_lines(batch)).dropDuplicates(["export_id", "line_no"]).withColumn("export_group", folder)
    # one id per file of the micro-batch
    ids = [r[0] for r in batch.select("export_id").distinct().collect()]
    groups = {i // EXPORTS_PER_FOLDER for i in ids}
    held = batch.sparkSession.read.schema(checked.schema).parquet(table)
    held = held.where(F.col("export_group").isin(groups) & F.col("export_id").isin(ids)).select("export_id", "line_no")
    new = checked.join(held, ["export_id", "line_no"], "left_anti")
    new.write.mode("append").partitionBy("export_group").parquet(table)


def load_exports_stream(
    spark: SparkSession, folder: str, table: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> None:
    """Load every export file that landed since the last run, then stop."""
    make_folder(spark, table)
    reader = spark.readStream.schema(EXPORT_FILE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    with many_folders(spark):
        lines = export_lines(reader.option("lineSep", "\n").text(folder))
        query = (
            lines.writeStream.foreachBatch(lambda df, batch_id: _append_new_lines(df, table))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        run_available(query)


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """Rejected lines with their reasons, one row per (export_id, line_no)."""
    return rejected_lines(spark.read.parquet(table))


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The loaded listings, one row per (export_id, line_no)."""
    return loaded_lines(spark.read.parquet(table))
