"""Tables that a stream keeps reduced, with snapshots that keep lookups short.

Every micro-batch appends its own reduced rows.  Now and then the newest
snapshot and all later batches are reduced to a new snapshot, so a lookup reads
one snapshot and the few batches after it, however long the stream has run.

The reduction must give the same result when applied to its own results, in
any order and with repeated rows.  Then a replayed batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class ReducedTable:
    """A table under ``path``: ``batches/batch=<n>`` and ``snapshots/upto=<n>-<id>``."""

    spark: SparkSession
    path: str
    reduce: Callable[[DataFrame], DataFrame]
    #: Batches between two snapshots.
    snapshot_every: int = 20

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; usable as a ``foreachBatch`` function."""
        self.reduce(df).write.mode("append").parquet(f"{self.path}/batches/batch={batch_id}")
        if (batch_id + 1) % self.snapshot_every == 0:
            self.snapshot(batch_id)

    def snapshot(self, upto: int) -> None:
        """Write a snapshot of everything up to batch ``upto``, in a folder of its
        own; what a failed attempt left behind is never read."""
        self._read(upto).write.parquet(f"{self.path}/snapshots/upto={upto}-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """The reduced rows of all batches so far."""
        return self._read(None)

    def _read(self, upto: int | None) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.path}/batches")
        columns = [c for c in rows.columns if c != "batch"]
        if upto is not None:
            rows = rows.where(F.col("batch") <= upto)
        done = [s for s in self._snapshots() if upto is None or s[0] <= upto]
        if done:
            last, folder = max(done)
            newest = self.spark.read.schema(rows.select(*columns).schema).parquet(folder)
            # the filter on their folders' names skips the older batches
            rows = newest.union(rows.where(F.col("batch") > last).select(*columns))
        return self.reduce(rows.select(*columns))

    def _snapshots(self) -> list[tuple[int, str]]:
        """The last batch and the folder of each snapshot whose writing has
        finished."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        marks = hadoop.Path(f"{self.path}/snapshots/upto=*/_SUCCESS")
        found = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
        folders = [f.getPath().getParent() for f in found or ()]
        return [(int(f.getName().split("=")[1].split("-")[0]), f.toString()) for f in folders]
