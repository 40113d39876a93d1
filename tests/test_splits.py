"""Splits and folds: disjoint, complete and independent of layout."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tabreg.functions.keys import fold_of, key_hash
from tabreg.operators.splitting import kfold_assign, train_test_split
from tabreg.plans import listings


def _ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_keyed_split_disjoint_complete_and_layout_free(spark, small_dir):
    df = listings.prices(spark, small_dir)
    train, test = train_test_split(df, key="id")
    assert train.count() + test.count() == df.count()
    assert not set(_ids(train)) & set(_ids(test))
    shuffled = df.repartition(7).select(*reversed(df.columns))
    train2, _ = train_test_split(shuffled, key="id")
    assert _ids(train2) == _ids(train)


def test_random_split_covers_rows(spark, small_dir):
    df = listings.prices(spark, small_dir)
    train, test = train_test_split(df, seed=0)
    assert train.count() + test.count() == df.count()


def test_folds_cover_and_repeat_per_key(spark, small_dir):
    df = kfold_assign(listings.prices(spark, small_dir), 3)
    per_id = df.groupBy("id").agg(F.countDistinct("fold").alias("n")).where("n > 1")
    assert per_id.count() == 0
    assert {r.fold for r in df.select("fold").distinct().collect()} == {0, 1, 2}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=20))
def test_hash_matches_python_md5(spark, keys):
    import hashlib

    df = spark.createDataFrame([(k,) for k in keys], "id BIGINT")
    got = [(r.id, r.h, r.f) for r in df.select("id", key_hash("id").alias("h"), fold_of("id").alias("f")).collect()]
    for k, h, f in got:
        want = int(hashlib.md5(f"0:{k}".encode()).hexdigest()[:8], 16)
        assert h == want and f == want % 3
