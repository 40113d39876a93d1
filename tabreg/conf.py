"""Session-level settings: where jobs keep durable intermediate output, and how
they list folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and saved models.

    It is read from ``spark.checkpoint.dir``.  On a cluster that setting must
    name shared storage, so a missing value is an error there.  In local mode
    a fresh temporary folder is made and registered instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so that checkpoints and job outputs survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="tabreg-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def make_folder(spark: SparkSession, path: str) -> str:
    """Make a folder where Spark's own readers and writers find it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return make_folder(spark, f"{checkpoint_root(spark)}/tabreg/{job}/{uuid.uuid4().hex}")


@contextmanager
def many_folders(spark: SparkSession) -> Iterator[None]:
    """Within this, inputs of many folders are listed by one task per core.

    Spark's default is one task per folder, and starting a task takes far longer
    than listing a folder.  A stream lists its folder throughout its run, so the
    run must end within this.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def table_path(base: str, name: str) -> str:
    """Path of a named parquet table under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"
