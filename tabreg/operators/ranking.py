"""Positions of rows within ordered groups, without a task per group.

``row_number`` over a window puts each group into one task.  Here rows are
dealt into ranges of neighbouring rows, so a group of any size is spread over
many tasks, and each range only needs to know how many rows of the group lie
before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.conf import job_dir

#: Bits of ``monotonically_increasing_id`` that count rows inside a partition.
_ROW_BITS = 33


def number_rows(df: DataFrame, group: tuple[str, ...], order: tuple[Column, ...], position: str = "position", size: str = "group_rows") -> DataFrame:
    """``df`` with each row's place in its group, from 0, and the group's rows.

    Null is a group of its own.  Rows that are equal in ``order`` get different
    places in no set order, so name enough columns.  The ordered rows are
    written to shared storage once, which fixes their places.
    """
    spark = df.sparkSession
    by = [F.col(f"`{c}`") for c in group]
    path = f"{job_dir(spark, 'numbered_rows')}/rows"
    ranges = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    ranges.withColumn("place in range", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("range", F.shiftrightunsigned("place in range", _ROW_BITS))

    # one row per range and group: at most as many as there are ranges and groups
    starts = rows.groupBy("range", *by).agg(F.min("place in range").alias("start"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*by)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        F.col("range").alias("start range"),
        *[c.alias(f"start {name}") for c, name in zip(by, group)],
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("start")).alias("shift"),
        F.sum("rows").over(whole).alias(size),
    )
    same = [F.col("range") == F.col("start range"), *[c.eqNullSafe(F.col(f"start {name}")) for c, name in zip(by, group)]]
    kept = [F.col(f"`{c}`") for c in df.columns if c not in (position, size)]
    return rows.drop(size).join(starts, reduce(Column.__and__, same)).select(*kept, (F.col("place in range") + F.col("shift")).alias(position), size)
