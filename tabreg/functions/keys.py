"""Reproducible row assignment by key hash.

``randomSplit`` depends on partitioning and column order, so splits and
folds that must repeat across runs and engines are computed from the key
alone: ``h`` is the first 8 hex digits of ``md5('<seed>:<key>')`` read as a
non-negative integer.  Every copy of a key lands on the same side and in the
same fold, and the assignment is a pure projection (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: str | Column, seed: int = 0) -> Column:
    """``h`` of a key column: BIGINT in [0, 2**32)."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_side(key: str | Column, train_share: float = 0.7, seed: int = 0) -> Column:
    """'train' when ``h % 10000 < share * 10000``, else 'test'."""
    cut = int(round(train_share * 10000))
    return F.when(key_hash(key, seed) % 10000 < cut, F.lit("train")).otherwise(F.lit("test"))


def is_train(key: str | Column, train_share: float = 0.7, seed: int = 0) -> Column:
    cut = int(round(train_share * 10000))
    return key_hash(key, seed) % 10000 < cut


def fold_of(key: str | Column, folds: int = 3, seed: int = 0) -> Column:
    """Validation fold ``h % folds`` as INT."""
    return (key_hash(key, seed) % folds).cast("int")
