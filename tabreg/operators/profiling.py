"""Data profiles a modeller checks before fitting: nulls, label spread per
category, repeated keys, arrival delays, quantiles, cardinalities, spelling
variants, bin needs and categories that a vocabulary lacks.

Every profile is a grouped aggregation with partial (map-side) aggregation,
so a dominant value or key is combined per partition before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.keys import fold_of
from tabreg.functions.text import fold_text_col
from tabreg.functions.time import seconds_between, utc_month
from tabreg.operators.indexing import long_categories


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, total_rows, null_rows`` for every column of
    every table (one pass per table)."""
    out = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("__total"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols],
        )
        long = agg.select(
            F.lit(name).alias("table_name"),
            F.col("__total").alias("total_rows"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
            ).alias("kv"),
        )
        out.append(long.select("table_name", "kv.column_name", "total_rows", "kv.null_rows"))
    return _union(out)


def label_by_category(df: DataFrame, cols: tuple[str, ...], label: str = "price") -> DataFrame:
    """Label summary per raw value of each categorical column (non-null label)."""
    rows = long_categories(df.where(F.col(label).isNotNull()), cols, extra=(label,))
    y = F.col(label)
    return rows.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(y).alias(f"min_{label}"),
        F.max(y).alias(f"max_{label}"),
        F.avg(y.cast("double")).alias(f"mean_{label}"),
        F.stddev_pop(y.cast("double")).alias(f"std_{label}"),
    )


def repeated_keys(df: DataFrame, key: str = "id", event_time: str = "listed_at",
                  arrival_time: str = "ingested_at", value: str = "price") -> DataFrame:
    """Keys in two or more rows: rows, distinct_rows (all columns compared,
    nulls equal), first and last event time and the latest value (latest
    event time, then latest arrival, then the higher value, nulls last).

    Distinct rows are counted by first grouping on the whole row, which
    collapses exact repeats map-side before the key is shuffled.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    latest = F.struct(
        F.col(event_time), F.col(arrival_time), F.col(value).isNotNull().alias("_has"), F.col(value)
    )
    per_key = whole.groupBy(key).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(event_time).alias("first_listed"),
        F.max(event_time).alias("last_listed"),
        F.max(latest).alias("_latest"),
    )
    return per_key.where(F.col("rows") > 1).select(
        key, "rows", "distinct_rows", "first_listed", "last_listed", F.col(f"_latest.{value}").alias(f"latest_{value}")
    )


def arrival_delays(tables: dict[str, DataFrame], event_time: str = "listed_at",
                   arrival_time: str = "ingested_at", late_after_s: int = 86_400) -> DataFrame:
    """Per table and UTC month of the event time: rows, late rows and the
    largest delay in whole seconds."""
    out = []
    for name, df in tables.items():
        delay = seconds_between(event_time, arrival_time)
        out.append(
            df.select(F.lit(name).alias("table_name"), utc_month(event_time).alias("month"), delay.alias("d"))
        )
    return _union(out).groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("d") > late_after_s, 1)).alias("late_rows"),
        F.floor(F.max("d")).cast("bigint").alias("max_delay_s"),
    )


def approx_quantiles(df: DataFrame, col: str, probs: tuple[float, ...], accuracy: int = 10_000) -> DataFrame:
    """``p`` and a value of ``col`` whose rank is within ``N / accuracy`` of
    ``ceil(p * N)``, from one mergeable sketch pass."""
    pct = F.percentile_approx(F.col(col), F.array(*[F.lit(p) for p in probs]), accuracy)
    return df.where(F.col(col).isNotNull()).agg(
        F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), pct.alias(col)).alias("z")
    ).select(F.explode("z").alias("r")).select(F.col("r.p").alias("p"), F.col(f"r.{col}").alias(col))


def approx_cardinality(tables: dict[str, DataFrame], cols: tuple[str, ...], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null raw values per table and column.

    The columns are unpivoted and all tables go through one aggregation with
    one sketch per (table, column) group; sketches merge map-side, so only
    one per group and task is shuffled.  A single sketch at ``rsd=0.01``
    holds about 1,600 long words, so one wide row of sketches per table
    would make a very large aggregation buffer.
    """
    # Nulls are kept, so a column with no values still gets its row (0).
    rows = _union(
        [
            df.select(
                F.lit(name).alias("table_name"),
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
                ).alias("kv"),
            ).select("table_name", "kv.column_name", "kv.value")
            for name, df in tables.items()
        ]
    )
    return rows.groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct")
    )


def spelling_variants(tables: dict[str, DataFrame], cols: tuple[str, ...]) -> DataFrame:
    """Folded forms (NFKC, trimmed, lower case) with two or more raw spellings.

    Raw values are counted first, so the Python folding runs once per
    distinct value, not per row.
    """
    counts = _union(
        [
            long_categories(df, cols).groupBy(F.lit(name).alias("table_name"), "column_name", "value").agg(
                F.count(F.lit(1)).alias("rows")
            )
            for name, df in tables.items()
        ]
    )
    folded = counts.withColumn("folded", fold_text_col("value"))
    return (
        folded.groupBy("table_name", "column_name", "folded")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def level_counts(tables: dict[str, DataFrame], cols: tuple[str, ...]) -> DataFrame:
    """Exact distinct non-null values per table and column."""
    out = []
    for name, df in tables.items():
        out.append(
            long_categories(df, cols)
            .groupBy(F.lit(name).alias("table_name"), "column_name")
            .agg(F.countDistinct("value").alias("levels"))
        )
    return _union(out)


def bins_required(tables: dict[str, DataFrame], cols: tuple[str, ...], max_bins: int = 32) -> DataFrame:
    """Levels per column against a bin limit: bins needed with and without
    an extra level for unseen values, and whether the limit suffices.  Columns
    without values need none."""
    found = level_counts(tables, cols)
    every = found.sparkSession.createDataFrame([(t, c) for t in tables for c in cols], "table_name string, column_name string")
    lv = every.join(found, ["table_name", "column_name"], "left").withColumn("levels", F.coalesce("levels", F.lit(0)))
    return lv.select(
        "table_name",
        "column_name",
        "levels",
        F.col("levels").alias("bins_needed"),
        (F.col("levels") + 1).alias("bins_needed_keep"),
        (F.col("levels") <= max_bins).alias("fits"),
    )


def unseen_values(vocab_rows: DataFrame, new_rows: DataFrame, cols: tuple[str, ...],
                  time_col: str = "listed_at") -> DataFrame:
    """Values of ``new_rows`` absent from the distinct values of
    ``vocab_rows`` per column: value, rows holding it, earliest time."""
    vocab = long_categories(vocab_rows, cols).distinct()
    new = (
        long_categories(new_rows, cols, extra=(time_col,))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("first_listed"))
    )
    return new.join(vocab, ["column_name", "value"], "left_anti")


def single_fold_values(df: DataFrame, cols: tuple[str, ...], key: str = "id", folds: int = 3,
                       seed: int = 0) -> DataFrame:
    """Category values present in exactly one validation fold."""
    rows = long_categories(df.withColumn("fold", fold_of(key, folds, seed)), cols, extra=("fold",))
    per_fold = rows.groupBy("column_name", "value", "fold").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_fold.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_folds"), F.min("fold").alias("fold"), F.sum("rows").alias("rows"))
        .where(F.col("n_folds") == 1)
        .select("column_name", "value", "fold", "rows")
    )
