"""Positions within groups against a plain sort."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tabreg.operators.ranking import number_rows


def test_places_follow_the_order_within_each_group(spark):
    rows = [(g, (i * 7919) % 1009, "old") for g, n in (("hot", 900), ("small", 3), (None, 40)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v int, position string").repartition(6)
    got = defaultdict(dict)
    for r in number_rows(df, ("g",), (F.desc("v"),)).collect():
        got[r.g][r.position] = r.v
        assert r.group_rows == sum(1 for x in rows if x[0] == r.g)
    for g, places in got.items():
        assert [places[i] for i in range(len(places))] == sorted((v for h, v, _ in rows if h == g), reverse=True)


def test_one_group_spread_over_many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # or few rows would become one range
    try:
        df = spark.range(5000).select(F.lit("a").alias("g"), "id")
        got = number_rows(df, ("g",), (F.col("id"),)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(got) == 5000 and all(r.position == r.id for r in got)
    assert number_rows(df.limit(0), ("g",), (F.col("id"),)).count() == 0


def test_without_groups_all_rows_are_numbered(spark):
    df = spark.createDataFrame([(c,) for c in "dbca"], "v string")
    assert {r.v: r.position for r in number_rows(df, (), (F.col("v"),)).collect()} == dict(zip("abcd", range(4)))
