"""Train/test splits and validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.keys import fold_of, is_train, key_hash


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 0,
    key: str | None = None,
) -> list[DataFrame]:
    """Split ``df`` into disjoint tables that cover it.

    With ``key`` the split is by key hash: every copy of a key falls on one
    side and the result does not depend on partitioning.  Without it, rows
    are split independently by ``randomSplit``, whose membership can change
    with partitioning.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    share = weights[0] / sum(weights)
    # A null key fails the job when it is met, without an extra pass.
    side = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"keyed split: null key in {key!r}"))).otherwise(
        is_train(key, share, seed)
    )
    return [df.where(side), df.where(~side)]


def keyed_sides(df: DataFrame, key: str = "id", train_share: float = 0.7, seed: int = 0) -> DataFrame:
    """One row per distinct key: ``key, h, side``."""
    cut = int(round(train_share * 10000))
    keys = df.select(F.col(key)).distinct()
    h = key_hash(key, seed)
    return keys.select(
        F.col(key), h.alias("h"), F.when(h % 10000 < cut, "train").otherwise("test").alias("side")
    )


def kfold_assign(df: DataFrame, folds: int = 3, seed: int = 0, key: str | None = "id") -> DataFrame:
    """Append ``fold`` in 0..folds-1.

    With ``key`` the fold is ``h % folds``; without it, a seeded uniform draw
    per row (not stable under repartitioning).
    """
    if key is None:
        return df.withColumn("fold", F.floor(F.rand(seed) * folds).cast("int"))
    return df.withColumn("fold", fold_of(key, folds, seed))
