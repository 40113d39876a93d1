"""Fill-in-the-middle outputs against cutting the whole token list."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tabreg.llm.fill_in_middle import TokenCounter, chunk_ends, move_middles, restored

ODD_TEXTS = [None, "", " ", "a", "É", "<P>marked", "ends <M>", "<S", "<<P", "x" * 50_000, "word " * 20_000, "ab" * 40_000 + "!", "😀é" * 3000, "\x00 tab\tend"]


def expected(key, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digits = sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    p, m, s = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_cutting_all_tokens(spark):
    random = Random(3)
    passage = "".join(random.choices("abc dE.9é\n", k=3000))
    texts = ODD_TEXTS + ["".join(random.choices("ab <PSM", k=random.randrange(60))) for _ in range(200)]
    texts += [passage[random.randrange(3000) :] + "".join(random.choices("xyz ", k=random.randrange(900))) + passage for _ in range(100)]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, passage, "old"), (3, passage, "old"), (3, passage, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = move_middles(docs).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.again == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert move_middles(docs.limit(0)).count() == 0


@pytest.mark.parametrize("remembered", [10, 1_000_000])
def test_chunks_follow_the_content(remembered):
    random = Random(8)
    shared = "".join(random.choices("abcdefgh ,", k=20_000))
    counter = TokenCounter(remembered)
    ends = [set(e - len(start) for e in counter.borders(start + shared)[0]) for start in ("", "some other beginning ", "x" * 999)]
    assert len(ends[0] & ends[1] & ends[2]) > 0.9 * len(ends[0])
    assert max(b - a for a, b in zip(chunk_ends("x" * 99_999), chunk_ends("x" * 99_999)[1:])) <= 4096
