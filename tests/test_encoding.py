"""Vocabularies, codes and feature vectors on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tabreg.operators.assembly import assemble_features, assembler, features_array
from tabreg.operators.indexing import fit_indexer, index_columns, indexer_labels, join_codes, vocabulary_table
from tabreg.sources.csv import csv_scan, schema_report, write_csv
from tabreg.spec import LISTING_SPEC, FeatureSpec


def test_vocabulary_ties_sort_by_label(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("B",), (None,)], "x STRING")
    assert indexer_labels(fit_indexer(df, ["x"]))["x"] == ["c", "B", "a", "b"]
    rows = vocabulary_table(df, ["x"]).orderBy("code").collect()
    assert [(r.label, r.cnt, r.code) for r in rows] == [("c", 2, 0.0), ("B", 1, 1.0), ("a", 1, 2.0), ("b", 1, 3.0)]


def test_invalid_categories(spark):
    vocab = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("B",), (None,)], "x STRING")
    new = spark.createDataFrame([("z",), (None,), ("c",)], "x STRING")
    with pytest.raises(Exception):
        fit_indexer(vocab, ["x"], "error").transform(new).collect()
    skip = fit_indexer(vocab, ["x"], "skip").transform(new).collect()
    assert [r.x for r in skip] == ["c"]
    keep = fit_indexer(vocab, ["x"], "keep").transform(new).collect()
    assert [r.xIndex for r in keep] == [4.0, 4.0, 0.0]


def test_non_ascii_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "銀", 10), (2, "金", 20), (3, "銀", 30), (4, "プラチナ", 40)], "id INT, material STRING, weight INT"
    )
    back = csv_scan(spark, write_csv(df, str(tmp_path / "ja")))
    assert [r.type for r in schema_report(spark, back).orderBy("position").collect()] == ["INT", "STRING", "INT"]
    assert indexer_labels(fit_indexer(back, ["material"]))["material"] == ["銀", "プラチナ", "金"]


def test_mostly_zero_row_is_sparse(spark):
    spec = FeatureSpec(label="y", categorical=(), numeric=("a", "b", "c", "d", "e"))
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 5)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, e INT")
    out = assembler(spec).transform(df)
    assert out.first().features == SparseVector(5, {4: 5.0})
    assert out.select(features_array()).first()[0] == [0.0, 0.0, 0.0, 0.0, 5.0]


@pytest.mark.parametrize("bad", [None, float("nan")])
def test_null_or_nan_number_raises(spark, bad):
    spec = FeatureSpec(label="y", categorical=(), numeric=("a", "b", "c", "d", "e"))
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, bad)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, e DOUBLE")
    with pytest.raises(Exception):
        assembler(spec).transform(df).collect()


def test_slot_order_is_categories_then_numbers(spark):
    spec = FeatureSpec()
    df = spark.createDataFrame(
        [("Gold", "Ring", 12, "A", "Shop", 100), ("Gold", "Pin", 7, "B", "Shop", 50), ("Silver", "Ring", 3, "A", "Web", 9)],
        "material STRING, shape STRING, weight INT, brand STRING, shop STRING, price INT",
    )
    rows = assemble_features(index_columns(df, spec.categorical), spec).select(features_array()).collect()
    assert [r[0] for r in rows] == [[0.0, 0.0, 0.0, 0.0, 12.0], [0.0, 1.0, 1.0, 0.0, 7.0], [1.0, 0.0, 0.0, 1.0, 3.0]]


def test_vocabulary_counts_every_copy(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), ("Y ",), ("Y ",), ("Y ",)], "v STRING")
    rows = vocabulary_table(df, ["v"]).orderBy("code").collect()
    assert [(r.label, r.cnt) for r in rows] == [("Y ", 3), ("x", 2), ("y", 1)]
    assert vocabulary_table(df, ["v"]).agg(F.max("code")).first()[0] == 2.0


def test_encoding_reads_the_table_once_more_than_counting(spark, small_dir):
    """The vocabulary is counted when it is made; encoding reads its stored copy."""
    df = spark.read.parquet(f"{small_dir}/gem_prices.parquet")
    coded = join_codes(df, vocabulary_table(df, LISTING_SPEC.categorical), LISTING_SPEC.categorical)
    plan = coded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ingested_at#") > 0 and plan.count("Relation [id#") == 1
