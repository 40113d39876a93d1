"""Shared row handling: Arrow batches through a function, and written intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tabreg.conf import checkpoint_root

#: Rows handled at once; bounds a worker's memory when texts are long.
SLICE_ROWS = 256

_prepared: dict[str, Callable] = {}
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def _prepare(token: str, make: Callable[[], Callable]) -> Callable:
    """The function that ``make`` returns; a worker keeps the latest one."""
    if token not in _prepared:
        _prepared.clear()
        _prepared[token] = make()
    return _prepared[token]


def map_rows(
    df: DataFrame,
    make: Callable[[], Callable[[dict[str, list]], dict[str, list]]],
    reads: tuple[str, ...],
    adds: str,
    keeps: tuple[str, ...] | None = None,
) -> DataFrame:
    """Add columns computed in Python, a few hundred rows at a time.

    ``make`` runs once per worker process and returns the function that turns the
    columns named by ``reads`` into the columns declared by ``adds``.  The
    other columns pass through (only those in ``keeps`` if given); a column
    whose name ``adds`` declares is replaced.
    """
    new = StructType.fromDDL(adds)
    keep = [f for f in df.schema if f.name not in new.names and (keeps is None or f.name in keeps)]
    kept = [f.name for f in keep]
    types = [to_arrow_type(f.dataType) for f in new]
    token = uuid.uuid4().hex
    source = df.select(*[f"`{c}`" for c in dict.fromkeys([*kept, *reads])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = _prepare(token, make)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                out = function({c: part.column(c).to_pylist() for c in reads})
                arrays = [part.column(c) for c in kept] + [pa.array(out[n], t) for n, t in zip(new.names, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *new.names])

    return source.mapInArrow(run, StructType([*keep, *new.fields]))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in shared storage and read
    back: later steps start from the files, also after an executor is lost."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tabreg-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (noted := _noted.get()) is not None:
        noted.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def noted_folders() -> Iterator[list[str]]:
    """The folders that ``written`` makes within the block, in order."""
    folders: list[str] = []
    token = _noted.set(folders)
    try:
        yield folders
    finally:
        _noted.reset(token)


def remove_written(spark: SparkSession, folders: list[str]) -> None:
    """Delete noted folders that nothing reads any more."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
