"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tabreg.llm import queries
from tabreg.llm.manifest import build_manifest, folded, leaf_hash


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grown(nodes):
    """The last node over ``nodes``, and every node's siblings on the way."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for i in owners[at]:
                    proofs[i].append(("".join(nodes[k] for k in run if k < at), "".join(nodes[k] for k in run if k > at)))
        owners = [[i for at in run for i in owners[at]] for run in runs]
        nodes = [h(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """``{(key, leaf): (subroot, root, proof)}`` of rows ``(key, group, leaf)``."""
    groups = defaultdict(list)
    for key, group, leaf in rows:
        groups[group].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: grown([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = grown([trees[g][0] for g in names])
    return {
        (key, leaf): (trees[g][0], root, trees[g][1][i] + above[n]) for n, g in enumerate(names) for i, (_, key, leaf) in enumerate(sorted(groups[g]))
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 700}, {"en": 4200, None: 1, "": 9, "é": 65, "z": 2}, {str(i): 1 + i % 3 for i in range(70)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [((i * 7919) % 104729, g, h(str((g, i)))) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, lang string, leaf string, root string").repartition(5)
    out = build_manifest(df, "lang", ("doc_id",))
    assert out.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    got = out.withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        subroot, root, proof = want[(r.doc_id, r.leaf)]
        assert (r.subroot, r.root, r.folded, [tuple(s) for s in r.proof]) == (subroot, root, root, proof)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(None, "a", h("x")), (1, "a", h("y")), (1, "a", h("y")), (1, "a", h("w")), (None, None, h("v"))]
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    out = build_manifest(df, "lang", ("doc_id",))
    assert out.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0 and out.count() == 5
    assert build_manifest(df.limit(0), "lang", ("doc_id",)).count() == 0


def test_leaf_hash_frames_its_values(spark):
    df = spark.createDataFrame([(12, None, "é"), (None, "", None)], "a long, b string, c string")
    got = [r[0] for r in df.select(leaf_hash(*map(F.col, "abc"))).collect()]
    assert got == [h("2:12", "-", "2:é"), h("-", "0:", "-")]


def test_tampered_documents_fail_the_check(spark, small_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in queries.dataset_manifest(spark, small_dir).collect():
        from zlib import crc32

        text = docs[r.doc_id].text
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
        assert r.verified == (not changed) == (r.folded_root == r.root)
