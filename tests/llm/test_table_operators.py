"""Operators that relate documents to each other, and the whole pipeline."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabreg.conf import checkpoint_root
from tabreg.llm import queries
from tabreg.llm.fingerprints import fingerprint_documents, likeness, with_next
from tabreg.llm.near_duplicates import GolayKeys, _Groups, connected_components, fingerprint_links, linked, near_duplicates, simhash
from tabreg.llm.rows import noted_folders
from tabreg.llm.sharding import assign_shards, deal


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**64, 2000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, i % 5, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = GolayKeys()

    def pairs(prints):
        return {(int(r), int(k)) for key, rows in keys.of(prints) for k, r in zip(key, rows)}

    assert len({r for r, _ in pairs(a) & pairs(b)}) == len(a)


def test_links_connect_large_and_small_groups():
    chain = np.array([(1 << i) - 1 for i in range(60)] * 3, np.uint64)
    for keys in (np.repeat([1, 2, 3], 60), np.zeros(180, np.int64)):
        a, b = linked(keys, chain, 1)
        assert len(a) == 59 and set(b.tolist()) == {0}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def test_near_duplicates_equal_all_pairs(spark):
    text = " ".join(f"word{i}" for i in range(300))
    texts = [text, text, text.replace("word7 ", "other "), "quite another text of its own", None, "", "a b", text.upper()]
    rows = [(i + 5, t) for i, t in enumerate(texts)] + [(None, text), (5, text)]
    prints = [simhash(t) for _, t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 4:
                    label[i] = label[j] = min(label[i], label[j])
    want = sorted((str(k), min(r[0] for r, m in zip(rows, label) if m == n and r[0] is not None)) for (k, _), n in zip(rows, label))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == want


def test_large_key_groups_are_compared_in_blocks(spark):
    rng = np.random.default_rng(3)
    # few differing bits: thousands of fingerprints share each key
    low = rng.choice(1 << 16, 1500, replace=False)
    prints = [int(p) for p in low] + [int(p) << 40 for p in low[:500]]
    df = spark.createDataFrame([(p,) for p in prints], "simhash long")

    def components(links):
        return {tuple(r) for r in connected_components(links).collect()}

    for bits in (1, 2):
        want = components(fingerprint_links(df, bits))
        assert components(fingerprint_links(df, bits, group_rows=100)) == want


def test_blocks_don_t_depend_on_how_rows_arrive():
    keys = np.repeat([1, 2, 3, 4, 5], [3, 25, 10, 11, 4])
    prints = np.arange(len(keys))
    for size in (1, 4, 7, 26, 60):
        groups, whole, cut = _Groups(10), [], []
        for at in range(0, len(keys), size):
            found = groups.take(keys[at : at + size], prints[at : at + size], last=at + size >= len(keys))
            whole += zip(*found[0])
            cut += zip(*found[1])
        assert whole == [(k, p) for k, p in zip(keys, prints) if k in (1, 3, 5)]
        assert cut == [(k, p, (p - (3 if k == 2 else 38)) // 5) for k, p in zip(keys, prints) if k in (2, 4)]


@pytest.mark.parametrize("rows, copies", [(0, 0), (5, 0), (1000, 0), (50, 25_000)])
def test_shards_are_even_and_slots_gapless(spark, rows, copies):
    docs = spark.range(rows).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("old").alias("shard"))
    docs = docs.union(spark.range(copies).select(F.lit(3).cast("long"), F.lit("old")))
    got = assign_shards(docs, 7)
    sizes = {r["shard"]: r for r in got.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect()}
    assert sum(r.n for r in sizes.values()) == rows + copies
    assert all(r.n == r.d == r.m + 1 for r in sizes.values())
    if rows >= 7:
        assert max(r.n for r in sizes.values()) - min(r.n for r in sizes.values()) <= 1


def test_changed_values_leave_rows_in_their_shard(spark):
    docs = spark.range(2000).withColumn("size", F.col("id") % 7)
    before, after = (
        {r["id"]: r.shard for r in assign_shards(d, 5, key=("id",)).collect()} for d in (docs, docs.withColumn("size", F.lit(9)))
    )
    assert before == after


def test_a_full_shard_passes_rows_clockwise():
    runs = deal([6, 0, 0, 2], [0, 1, 2, 0], 3)
    assert sorted(runs) == [(0, 0, 3, 0, 0), (0, 3, 6, 1, 0), (3, 0, 2, 2, 0)]


def test_next_documents_cross_buckets_and_wrap(spark):
    ids = [*range(0, 300), *range(10**9, 10**9 + 300), 2**62, -5]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r["next"].text for r in with_next(docs, "doc_id", ("text",), F.xxhash64("text")).collect()}
    order = sorted(ids, reverse=True)
    assert got == {i: f"t{order[(k + 1) % len(order)]}" for k, i in enumerate(order)}
    odd = spark.createDataFrame([(None, "n"), (4, "b"), (4, "a")], "doc_id long, text string")
    assert sorted(r["next"].text for r in with_next(odd, "doc_id", ("text",), F.xxhash64("text")).collect()) == ["a", "b", "n"]
    assert with_next(docs.limit(0), "doc_id", ("text",), F.xxhash64("text")).count() == 0


def test_likeness_estimates_shared_shingles(spark):
    def text(start, n):
        return " ".join(f"w{i}" for i in range(start, start + n))

    pairs = [(text(0, 1000), text(0, 1000)), (text(0, 1000), text(500, 1000)), (text(0, 1000), text(5000, 1000)), (None, ""), ("", "a"), ("a", "A!")]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = fingerprint_documents(fingerprint_documents(df, "a").withColumnRenamed("fingerprint", "x"), "b")
    got = [r[0] for r in df.select(likeness(F.col("x"), F.col("fingerprint"))).collect()]
    assert got[0] == 1 and got[1] == pytest.approx(1 / 3, abs=0.15) and got[2] < 0.12
    assert got[3:] == [1, 0, 1]


@pytest.fixture(scope="module")
def odd_dir(spark, small_dir, tmp_path_factory):
    """The small tables with nulls, repeated rows and keys, and a clashing column."""
    path = tmp_path_factory.mktemp("odd")
    for name in ("documents", "labels", "benchmark", "pages"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        key = df.columns[0]
        nulls = df.limit(2).select(*[F.lit(None).cast(t).alias(c) for c, t in df.dtypes])
        shifted = df.where(f"{key} < 9").withColumn(key, F.col(key) + 1)
        df.union(nulls).union(df.where(f"{key} < 5")).union(shifted).withColumn("score", F.lit("kept")).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_keeps_clean_documents_once(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir).persist()
    assert out.columns == [*docs.columns, "token_ids", "decoded"]
    assert out.where("text is null or score <> 'kept'").count() == 0
    assert out.groupBy("text").count().where("count > 1").count() == 0
    hit = find_items(spark, odd_dir)
    assert not hit & {r.text for r in out.select("text").collect()}
    one = docs.where("doc_id = 100").first()
    assert out.where(F.col("text") == one.text).count() == 1 or one.text in hit or len(one.text) < 100


def test_pipeline_fills_missing_languages_and_leaves_one_table(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    missing = F.col("doc_id") % 10 == 0
    docs.withColumn("lang", F.when(~missing, F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    with noted_folders() as folders:
        found = corpus_pipeline.keep_known_languages(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert not folders
    both = found.where(missing).join(docs.select("doc_id", F.col("lang").alias("written")), "doc_id")
    assert both.count() > 5 and both.where("not lang <=> written").count() == 0

    root = Path(checkpoint_root(spark).removeprefix("file:")) / "tabreg-llm"
    before = set(root.glob("*"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.where("lang is null").count() == 0 < out.count()
    assert [p.name.split("-")[0] for p in set(root.glob("*")) - before] == ["tokens"]


def find_items(spark, base):
    from tabreg.llm.decontamination import find_benchmark_text

    found = find_benchmark_text(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return {r.text for r in found.where("size(passages) > 0").select("text").collect()}


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.contaminated_documents, "documents"), (queries.document_shards, "documents"), (queries.document_fingerprints, "documents"),
        (queries.toxicity_scores, "documents"), (queries.page_texts, "pages"), (queries.license_labels, "documents"),
        (queries.document_groups, "documents"), (queries.token_digests, "documents"), (queries.secret_spans, "documents"),
        (queries.document_languages, "documents"), (queries.quality_verdicts, "documents"), (queries.dataset_manifest, "documents"),
        (queries.middles_moved, "documents"),
    ],
)
def test_queries_return_a_row_for_every_row(spark, odd_dir, tmp_path, query, table):
    assert query(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
    for name in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert query(spark, str(tmp_path)).count() == 0
