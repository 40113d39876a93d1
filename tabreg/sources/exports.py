"""Shop CSV exports: one CSV file per export, each with its own header order.

Exports are read line by line and the lines are numbered per file split
(see ``read_export_files``), in batch jobs and in the streaming loader
alike, so export size is not limited by what one task can hold.  For
folders of small files, ``explode_export_files`` numbers the lines of files
read whole (``wholetext``) with no join and no shuffle.

Parsing rules:

* a leading byte-order mark and one trailing CR per line are dropped;
* line 1 is the header and names the columns in that file's order;
* blank lines and repeats of the header line are skipped;
* fields split on commas outside double quotes; a quoted field loses its
  outer quotes and a doubled quote inside it stands for one quote;
* fields are not trimmed;
* a data line is loaded when it has exactly seven fields, an integer id
  and an empty-or-integer weight and price (integer: optional minus and
  digits, within the column's range).  Empty weight or price means null.

Every other data line is rejected with the first failing reason of
``field_count``, ``id``, ``weight``, ``price``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.conf import many_folders
from tabreg.spec import LISTING_COLUMNS

# Typed schema of a loaded export line.
LISTING_LINE_SCHEMA = (
    "export_id BIGINT, line_no INT, id BIGINT, material STRING, shape STRING, "
    "weight INT, brand STRING, shop STRING, price INT"
)

# Schema of the raw files when read as whole texts from a folder laid out as
# ``<folder>/export_id=<n>/<file>``.
EXPORT_FILE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("export_id", T.LongType())]
)

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_INT_TYPES = {"id": "bigint", "weight": "int", "price": "int"}


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every export file under ``folder`` as parsed, numbered lines.

    Returns one row per line: export_id, line_no, line, text (the line
    without byte-order mark and trailing CR), fields (the line split into
    CSV fields), header_text and names (the file's header and its fields).

    Files are read line by line, so a file larger than one split is read
    by several tasks.  Each line carries its file and the start of the
    split it came from; one aggregate row per (file, split) gives the split's
    first row id, its line count and its first line.  From those, every
    split learns how many lines precede it in its file and the file's
    header (the first line of split 0).  Joining that table back on
    (file, split) numbers the lines; no join key holds more than one
    split's lines, so a very large export does not pile onto one task.
    The line reader drops a leading byte-order mark from the raw first line.
    """
    with many_folders(spark):
        lines = export_lines(spark.read.schema(EXPORT_FILE_SCHEMA).option("lineSep", "\n").text(folder))
    return number_export_lines(lines)


def export_lines(text: DataFrame) -> DataFrame:
    """From a line-based text read (batch or stream) of an export folder:
    export_id, line, and the file and split start each line was read from."""
    return text.select(
        "export_id",
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def number_export_lines(lines: DataFrame) -> DataFrame:
    """Number and parse the rows of ``export_lines`` (see ``read_export_files``).

    ``lines`` must be the read itself with no shuffle in between, so that
    rows of one split stay together and in file order within their task.
    """
    # Increasing within a task, hence in file order within a split.
    raw = lines.withColumn("row_id", F.monotonically_increasing_id())
    splits = raw.groupBy("file", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("row_id").alias("first_row"),
        F.min_by("line", "row_id").alias("first_line"),
    )
    in_file = Window.partitionBy("file").orderBy("split")
    splits = splits.select(
        "file",
        "split",
        "first_row",
        F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.first("first_line").over(in_file).alias("header_line"),
    )
    numbered = raw.join(splits, ["file", "split"]).select(
        "export_id",
        (F.col("before") + F.col("row_id") - F.col("first_row") + 1).cast("int").alias("line_no"),
        "line",
        "header_line",
    )
    header = _clean(F.col("header_line"), F.lit(True))
    one = F.array(
        F.struct(
            _parsed_line(F.col("line"), F.col("line_no") == 1).alias("p"),
            split_fields(header).alias("names"),
        )
    )
    return numbered.select("export_id", "line_no", header.alias("header_text"), F.explode(one).alias("x")).select(
        "export_id", "line_no", "x.p.line", "x.p.text", "x.p.fields", "header_text", "x.names"
    )


def split_fields(text: Column) -> Column:
    """Split one CSV line into its fields (see module rules).

    Every second piece between double quotes is quoted; commas in the others
    become line feeds, which a line has none of, and the line is cut at those.
    """
    pieces = F.transform(F.split(text, '"', -1), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    return F.transform(F.split(F.array_join(pieces, '"'), "\n", -1), _unquote)


def _unquote(f: Column) -> Column:
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)


def _clean(text: Column, first: Column) -> Column:
    no_bom = F.when(first, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return F.regexp_replace(no_bom, r"\r\z", "")


def _parsed_line(line: Column, first: Column) -> Column:
    text = _clean(line, first)
    return F.struct(line.alias("line"), text.alias("text"), split_fields(text).alias("fields"))


def explode_export_files(files: DataFrame) -> DataFrame:
    """Turn whole-file rows ``(value, export_id)`` into parsed lines.

    Each line is split into fields inside the generator, once per line; the
    generator's output is a barrier that later filters cannot inline the
    split through.
    """
    text = F.col("value")
    parts = F.split(text, "\n", -1)
    # A file that ends with a newline has an empty element after it.
    n_lines = F.size(parts) - F.when(text.endswith("\n"), 1).otherwise(0)
    per_file = files.select("export_id", F.slice(parts, 1, F.greatest(n_lines, F.lit(0))).alias("lines"))
    header = _clean(F.element_at("lines", 1), F.lit(True))
    per_file = per_file.select(
        "export_id", "lines", header.alias("header_text"), split_fields(header).alias("names")
    )
    parsed = F.transform("lines", lambda line, i: _parsed_line(line, i == 0))
    return per_file.select(
        "export_id", "header_text", "names", F.posexplode(parsed).alias("pos", "p")
    ).select(
        "export_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "p.line",
        "p.text",
        "p.fields",
        "header_text",
        "names",
    )


def parse_line_rows(lines: DataFrame) -> DataFrame:
    """For lines held as rows ``(export_id, line_no, line)``: attach each
    export's first line as its header (one shuffle on export_id) and parse
    every line, giving the columns of ``read_export_files``."""
    headers = lines.where(F.col("line_no") == 1).select(
        "export_id", _clean(F.col("line"), F.lit(True)).alias("header_text")
    )
    rows = lines.join(headers, "export_id", "left")
    one = F.array(
        F.struct(
            _parsed_line(F.col("line"), F.col("line_no") == 1).alias("p"),
            split_fields(F.col("header_text")).alias("names"),
        )
    )
    return rows.select("export_id", "line_no", "header_text", F.explode(one).alias("x")).select(
        "export_id", "line_no", "x.p.line", "x.p.text", "x.p.fields", "header_text", "x.names"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (header, blank, repeated_header, data) and the fields of
    each line mapped to the listing columns by the file's header.

    Input: parsed lines as from ``read_export_files``.  Output columns:
    export_id, line_no, line, kind, n_fields and one STRING column per
    listing column (null when the line does not have exactly seven fields).
    """
    text = F.col("text")
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(text == "", "blank")
        .when(text == F.col("header_text"), "repeated_header")
        .otherwise("data")
    )
    seven = F.size("fields") == len(LISTING_COLUMNS)
    cols = []
    for name in LISTING_COLUMNS:
        pos = F.array_position("names", name).cast("int")
        cols.append(F.when(seven & (pos > 0), F.element_at("fields", pos)).alias(name))
    return lines.select(
        "export_id", "line_no", "line", kind.alias("kind"), F.size("fields").alias("n_fields"), *cols
    )


def _fits(c: Column, sql_type: str) -> Column:
    return c.rlike(_INTEGER) & c.try_cast(sql_type).isNotNull()


def reject_reason(parsed: DataFrame) -> Column:
    """First failing check of a data line, or NULL when it loads."""
    def empty_or_int(name: str) -> Column:
        return (F.col(name) == "") | _fits(F.col(name), _INT_TYPES[name])

    return (
        F.when(F.col("n_fields") != len(LISTING_COLUMNS), "field_count")
        .when(~_fits(F.col("id"), "bigint"), "id")
        .when(~empty_or_int("weight"), "weight")
        .when(~empty_or_int("price"), "price")
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """The data lines of numbered export lines, typed or with a reason.

    A line that loads has its seven values; one that doesn't has its text in
    ``line`` and the failed check in ``reason`` instead.
    """
    parsed = classify_lines(lines).where(F.col("kind") == "data")
    parsed = parsed.withColumn("reason", reject_reason(parsed))
    loads = F.col("reason").isNull()
    typed = [F.when(loads, F.col(c).try_cast(_INT_TYPES.get(c, "string"))).alias(c) for c in LISTING_COLUMNS]
    return parsed.select("export_id", "line_no", *typed, F.when(~loads, F.col("line")).alias("line"), "reason")


def loaded_lines(checked: DataFrame) -> DataFrame:
    """The typed lines among ``check_lines`` rows."""
    return checked.where(F.col("reason").isNull()).select("export_id", "line_no", *LISTING_COLUMNS)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The rejected lines among ``check_lines`` rows, with their reasons."""
    return checked.where(F.col("reason").isNotNull()).select("export_id", "line_no", "line", "reason")


def parse_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse numbered export lines into (loaded, rejected)."""
    checked = check_lines(lines)
    return loaded_lines(checked), rejected_lines(checked)


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Per reason: rejected lines and the distinct exports they came from."""
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("export_id").alias("exports")
    )


def inferred_schema(lines: DataFrame) -> DataFrame:
    """Type inference over the exports' seven-field data lines.

    One row per listing column: position, column_name, type (the first of
    INT, BIGINT, DOUBLE, STRING that holds every non-empty value; STRING when
    all are empty) and nullable (some value is empty).
    """
    parsed = classify_lines(lines).where(
        (F.col("kind") == "data") & (F.col("n_fields") == len(LISTING_COLUMNS))
    )
    long = parsed.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("v"))
                    for i, c in enumerate(LISTING_COLUMNS)
                ]
            )
        ).alias("kv")
    ).select("kv.*")
    v = F.col("v")
    non_empty = v != ""

    def all_non_empty(test: Column) -> Column:
        return F.min(F.when(non_empty, test.cast("int")))

    agg = long.groupBy("position", "column_name").agg(
        all_non_empty(_fits(v, "int")).alias("as_int"),
        all_non_empty(_fits(v, "bigint")).alias("as_bigint"),
        all_non_empty(v.rlike(_DECIMAL) & v.try_cast("double").isNotNull()).alias("as_double"),
        F.max((v == "").cast("int")).alias("has_empty"),
    )
    type_col = (
        F.when(F.col("as_int") == 1, "INT")
        .when(F.col("as_bigint") == 1, "BIGINT")
        .when(F.col("as_double") == 1, "DOUBLE")
        .otherwise("STRING")
    )
    return agg.select(
        F.col("position").cast("int").alias("position"),
        "column_name",
        type_col.alias("type"),
        (F.col("has_empty") == 1).alias("nullable"),
    )
