"""Frequency-ordered category vocabularies.

Codes are 0.0, 1.0, ... by row count descending; equal counts are ordered
by label ascending (code-point order, so upper case sorts first).  Labels
are compared exactly.  Nulls get no code.

``vocabulary_table`` counts labels and ranks them by ranges of neighbouring
ones, so a column may have more labels than a task can hold.  ``fit_indexer``
turns the counts into stock ``StringIndexerModel`` stages that the model
pipeline uses, whose labels travel with the model to the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.ranking import number_rows


def long_categories(df: DataFrame, cols: list[str] | tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows, nulls dropped;
    ``extra`` columns are carried along."""
    long = df.select(
        *extra,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("kv"),
    ).select(*extra, "kv.column_name", "kv.value")
    return long.where(F.col("value").isNotNull())


def label_counts(df: DataFrame, cols: list[str] | tuple[str, ...], rows: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """``column_name, label, cnt`` for each categorical column (and each value of ``by``).

    Where a row of ``df`` stands for several, the column ``rows`` says for how many.
    """
    count = F.count(F.lit(1)) if rows is None else F.sum(rows).cast("long")
    long = long_categories(df, cols, by if rows is None else (*by, rows))
    return long.groupBy(*by, "column_name", F.col("value").alias("label")).agg(count.alias("cnt"))


def vocabulary_table(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """``column_name, label, cnt, code`` for each categorical column.

    ``df`` is read once, here; the table is kept in shared storage.
    """
    ranked = number_rows(label_counts(df, cols), ("column_name",), (F.desc("cnt"), F.asc("label")))
    return ranked.select("column_name", "label", "cnt", F.col("position").cast("double").alias("code"))


def join_codes(df: DataFrame, vocabulary: DataFrame, cols: list[str] | tuple[str, ...], suffix: str = "_code") -> DataFrame:
    """Append each column's code by joining ``vocabulary_table`` rows; rows
    with a null or unknown value are left out.

    Nothing is collected, so a column may have any number of levels, and Spark
    picks the join by the vocabulary's size.
    """
    for c in cols:
        codes = vocabulary.where(F.col("column_name") == c).select(F.col("label").alias(f"{c} label"), F.col("code").alias(f"{c}{suffix}"))
        df = df.join(codes, F.col(c).cast("string") == F.col(f"{c} label")).drop(f"{c} label")
    return df


def fit_indexer(
    df: DataFrame,
    cols: list[str] | tuple[str, ...],
    handle_invalid: str = "error",
    suffix: str = "Index",
    rows: str | None = None,
) -> PipelineModel:
    """Fit the vocabularies of ``cols``: one ``StringIndexerModel`` per column,
    chained in a ``PipelineModel``.

    The vocabularies come from one distributed counting pass, are in the order
    of ``vocabulary_table`` and become part of the model, as with
    ``StringIndexer``; to encode without a model, use ``join_codes``, and for
    more labels than a model should hold, ``target_means``.  Each column gets its own single-column
    model, so the extra code of a null or unseen value is that column's own
    number of labels.  ``rows`` is as in ``label_counts``.
    """
    counts = {(r.column_name, r.label): r.cnt for r in label_counts(df, cols, rows).collect()}
    return indexer_of(counts, cols, handle_invalid, suffix)


def indexer_of(
    counts: dict[tuple[str, str], int], cols: list[str] | tuple[str, ...], handle_invalid: str = "error", suffix: str = "Index"
) -> PipelineModel:
    """The model that ``fit_indexer`` makes where a column's label has so many rows."""
    labels: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for (col, label), n in counts.items():
        labels[col].append((-n, label))
    stages = [
        StringIndexerModel.from_labels(
            [label for _, label in sorted(labels[c])], inputCol=c, outputCol=f"{c}{suffix}",
            handleInvalid=handle_invalid,
        )
        for c in cols
    ]
    return PipelineModel(stages=stages)


def indexer_labels(model: PipelineModel) -> dict[str, list[str]]:
    """Vocabulary of each input column, in code order."""
    return {m.getInputCol(): list(m.labels) for m in model.stages}


def with_handle_invalid(model: PipelineModel, handle_invalid: str) -> PipelineModel:
    """The same vocabularies with another treatment of null or unseen values."""
    return PipelineModel(stages=[m.copy().setHandleInvalid(handle_invalid) for m in model.stages])


def handle_invalid_of(model: PipelineModel) -> str | None:
    return model.stages[0].getHandleInvalid() if model.stages else None


def index_columns(
    df: DataFrame, cols: list[str] | tuple[str, ...], handle_invalid: str = "error"
) -> DataFrame:
    """Append ``<col>Index`` for every column, each with its own vocabulary
    fitted on ``df``."""
    return fit_indexer(df, cols, handle_invalid).transform(df)
