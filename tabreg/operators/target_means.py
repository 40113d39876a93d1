"""Categories replaced by their mean label, so that any number of levels fits
the trees' usual bins.

A value's mean is drawn towards the mean of all rows, the more so the rarer it
is: ``(label sum + weight * overall mean) / (rows + weight)``.  A row that the
model learns from gets means of the other folds only, overall mean included,
so its own label never enters its features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.keys import fold_of
from tabreg.operators.indexing import long_categories
from tabreg.spec import LISTING_SPEC, FeatureSpec

#: How many average rows each value is mixed with.
PRIOR_ROWS = 10


@dataclass
class TargetMeans:
    """Means by value, kept as a table: ``column_name, value, mean`` from all
    rows and ``other_folds``, one mean for each fold left out."""

    means: DataFrame
    overall: float
    other_folds: list[float]
    spec: FeatureSpec

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that ``encode`` adds."""
        return tuple(f"{c}_mean" for c in self.spec.categorical)

    def _joined(self, df: DataFrame, mean: Column, unseen: Column) -> DataFrame:
        names = df.columns
        for column, added in zip(self.spec.categorical, self.columns):
            known = self.means.where(F.col("column_name") == column).select(F.col("value").alias("known value"), "mean", "other_folds")
            df = df.join(known, F.col(column).cast("string") == F.col("known value"), "left")
            df = df.select(*names, F.coalesce(mean, unseen).alias(added))
            names = df.columns
        return df

    def encode(self, df: DataFrame) -> DataFrame:
        """``df`` with the mean of each category from all rows; unseen and null
        ones get the overall mean."""
        return self._joined(df, F.col("mean"), F.lit(self.overall))

    def encode_training(self, df: DataFrame) -> DataFrame:
        """The rows that the means were learned from, each with the means of the
        folds that it is not in."""
        fold = fold_of(self.spec.key, len(self.other_folds)) + 1
        overall = F.element_at(F.array(*map(F.lit, self.other_folds)), fold)
        return self._joined(df, F.element_at("other_folds", fold), overall)


def fit_target_means(train: DataFrame, path: str, spec: FeatureSpec = LISTING_SPEC, folds: int = 3, prior_rows: float = PRIOR_ROWS) -> TargetMeans:
    """Learn the means in one counting pass and write them to the new folder
    ``path``.  Labels must not be null."""
    spark: SparkSession = train.sparkSession
    label = F.col(spec.label).cast("decimal(38,6)")
    rows = train.select(*spec.categorical, label.alias("label"), fold_of(spec.key, folds).alias("fold"))
    totals = {r["fold"]: (float(r["total"]), r["rows"]) for r in rows.groupBy("fold").agg(F.sum("label").alias("total"), F.count("*").alias("rows")).collect()}

    def overall(left_out: int | None) -> float:
        used = [of for fold, of in totals.items() if fold != left_out]
        return sum(t for t, _ in used) / max(1, sum(n for _, n in used))

    whole, others = overall(None), [overall(k) for k in range(folds)]

    def mean(total: Column, count: Column, towards: Column) -> Column:
        return (total.cast("double") + prior_rows * towards) / (count + prior_rows)

    def in_fold(k: int) -> Column:
        return F.col("fold") == k

    # folds are counted side by side: one row per value
    counted = long_categories(rows, spec.categorical, extra=("label", "fold")).groupBy("column_name", "value").agg(
        mean(F.sum("label"), F.count("*"), F.lit(whole)).alias("mean"),
        F.array(*[
            mean(F.coalesce(F.sum(F.when(~in_fold(k), F.col("label"))), F.lit(0)), F.count_if(~in_fold(k)), F.lit(others[k])) for k in range(folds)
        ]).alias("other_folds"),
    )
    counted.write.parquet(path)
    return TargetMeans(spark.read.parquet(path), whole, others, spec)
