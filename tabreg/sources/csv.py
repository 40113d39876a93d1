"""CSV with a header line, read with type inference or a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Keep text exactly as written: no trimming on write or read.
_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header line.

    Without ``schema`` the column types are inferred, which costs one extra
    pass over the files; pass a schema to skip it.
    """
    reader = spark.read.options(**_TEXT_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of CSV files, each with a header line."""
    df.write.mode("errorifexists").options(**_TEXT_OPTIONS).csv(path)
    return path


_TYPE_NAMES = {
    T.IntegerType: "INT",
    T.LongType: "BIGINT",
    T.DoubleType: "DOUBLE",
    T.StringType: "STRING",
    T.BooleanType: "BOOLEAN",
    T.TimestampType: "TIMESTAMP",
    T.DateType: "DATE",
}


def type_name(dtype: T.DataType) -> str:
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString().upper()


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows: position (from 1), column_name, type, nullable."""
    rows = [(i + 1, f.name, type_name(f.dataType), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "position INT, column_name STRING, type STRING, nullable BOOLEAN"
    )
