"""Text statistics against plain counting, and the trees against their rules."""

from __future__ import annotations

import re
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from tabreg.llm import queries
from tabreg.llm.quality import COUNTS, FEATURES, count_text, features_of, fit_quality, fit_trees, score_quality

ODD_TEXTS = [None, "", "  \n\n ", "one", "é É x", "a b c a b c", "a a a a", "same\nsame\n same\nsame", "x" * 50_000, "word " * 20_000, "\x00\x1c tab\tend"]


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times: dict = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 3)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            copies += line in seen
            seen.add(line)
    return len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text)), copies, len(covered)


def test_counts_equal_plain_counting():
    random = Random(4)
    texts = ODD_TEXTS + [" ".join(random.choices("abcd#", k=random.randrange(40))).replace("d", random.choice("d\n")) for _ in range(500)]
    for text in texts:
        assert count_text(text)[:5] == plain_counts(text), text


def test_trees_learn_and_keep_their_directions():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 3))
    # the last feature misleads: it rises with the label only by chance in a corner
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.8)).astype(float)
    labels[(rows[:, 2] > 0.9)] = 1
    free, bound = (fit_trees(rows, labels, (0, 0, d)) for d in (0, -1))
    assert ((free.score(rows) > 0.5) == labels).mean() > 0.97
    grid = np.linspace(0, 1, 50)
    for row in rows[:200]:
        line = np.tile(row, (50, 1))
        line[:, 2] = grid
        assert (np.diff(bound.score(line)) <= 1e-12).all()
    assert np.ptp(free.score(np.column_stack([np.full((50, 2), 0.2), grid]))) > 0.5
    assert fit_trees(rows[:0], labels[:0], (0, 0, 0)).score(rows).tolist() == [0.5] * 3000


def test_flat_trees_equal_walking_each_tree():
    rng = np.random.default_rng(2)
    rows, labels = rng.random((400, 4)), rng.integers(0, 2, 400).astype(float)
    model = fit_trees(rows, labels, (0, 1, 0, -1), trees=7)
    for row, score in zip(rows, model.score(rows)):
        margin = model.bias
        for node in model.roots:
            while model.left[node] != node:
                node = (model.left if row[model.feature[node]] <= model.threshold[node] else model.right)[node]
            margin += model.value[node]
        assert np.isclose(score, 1 / (1 + np.exp(-margin)))


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra string").withColumn("good", F.lit("old"))
    unlabelled = fit_quality(docs.withColumn("quality", F.lit(None).cast("int")))
    got = score_quality(docs, unlabelled).collect()
    assert {r.score for r in got} == {0.5} and all(r.good and r.extra == "kept" for r in got)
    assert {r.doc_id: tuple(r[c] for c in COUNTS) for r in got} == {i: count_text(t) for i, t in enumerate(ODD_TEXTS)}
    assert score_quality(docs.limit(0), unlabelled).count() == 0


def test_held_out_documents_are_judged_well(spark, mid_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect() if crc32(str(r.doc_id).encode()) % 4 == 2}
    got = {r.doc_id: r for r in queries.quality_verdicts(spark, mid_dir).collect()}
    judged = [(labels[i], r.kept) for i, r in got.items() if i in labels and not r.base_failed]
    good = [kept for label, kept in judged if label == 1]
    poor = [kept for label, kept in judged if label == 0]
    assert sum(good) >= 0.95 * len(good) and sum(poor) <= 0.2 * len(poor)
    assert len(FEATURES) == features_of(np.zeros((1, len(COUNTS)))).shape[1]
