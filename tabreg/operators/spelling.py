"""Known values that unknown ones probably misspell.

Two texts are one edit apart only if they become equal when one character or
none is deleted from each.  So every value is entered under all its shortened
forms, values that share one are compared, and no value meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.conf import job_dir
from tabreg.functions.text import fold_text_col
from tabreg.operators.indexing import long_categories


def shortened(text: Column) -> Column:
    """Hashes of a text and of all texts with one character deleted."""
    places = F.sequence(F.lit(1), F.length(text))
    without = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(F.length(text) > 0, without).otherwise(F.array().cast("array<bigint>"))))


def one_swap_apart(a: Column, b: Column) -> Column:
    """Whether swapping two neighbouring characters turns one text into the other."""

    def swapped(i: Column) -> Column:
        start = F.substring(a, F.lit(1), i - 1)
        return F.concat(start, F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b

    return (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)


def suggest_spellings(known_rows: DataFrame, new_rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``column_name, value, rows, suggestion, edits`` for every value of
    ``new_rows`` that ``known_rows`` lack and that is near a known one.

    Values are compared in folded form.  They are near if those are equal
    (``edits`` 0) or inserting, deleting or replacing a character, or swapping
    two neighbours, makes them so (1).  Of several, the nearest is suggested,
    then the most frequent, then the first by code point.
    """
    out = job_dir(known_rows.sparkSession, "spellings")

    def counted(df: DataFrame, name: str) -> DataFrame:
        # written once: both tables are needed whole and by shortened form
        long_categories(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{out}/{name}")
        return df.sparkSession.read.parquet(f"{out}/{name}")

    known, new = counted(known_rows, "known"), counted(new_rows, "new")
    unknown = new.join(known, ["column_name", "value"], "left_anti").withColumn("form", fold_text_col("value"))
    known = known.select("column_name", F.col("value").alias("suggestion"), F.col("rows").alias("known_rows"), fold_text_col("value").alias("known_form"))
    pairs = unknown.withColumn("key", F.explode(shortened(F.col("form")))).join(
        known.withColumn("key", F.explode(shortened(F.col("known_form")))), ["column_name", "key"]
    )
    edits = (
        F.when(F.col("form") == F.col("known_form"), 0)
        .when((F.levenshtein("form", "known_form", 1) == 1) | one_swap_apart(F.col("form"), F.col("known_form")), 1)
    )
    best = F.min(F.struct("edits", (-F.col("known_rows")).alias("order"), "suggestion"))
    near = pairs.withColumn("edits", edits).where("edits is not null").groupBy("column_name", "value", "rows").agg(best.alias("best"))
    return near.select("column_name", "value", "rows", "best.suggestion", "best.edits")
