"""Entry errors, misspellings, cleaned listings and the search on them."""

from __future__ import annotations

import os
from itertools import product
from random import Random

import pytest
from tabreg.operators.spelling import suggest_spellings


def edits(a, b):
    """0, 1 or None for more, by trying every edit."""
    if a == b:
        return 0
    letters = set(b)
    near = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    near |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return 1 if b in near else None


def test_suggestions_equal_all_pairs(spark):
    random = Random(6)
    words = ["".join(random.choices("abé金", k=n)) for n in range(7) for _ in range(12)]
    known, new = words[::2], words[1::2] + [" AB ", "ＡＢ", None]
    got = suggest_spellings(spark.createDataFrame([(w,) for w in known], "brand string"), spark.createDataFrame([(w,) for w in new], "brand string"), ("brand",))
    want = {}
    for a, b in product(set(new) - {None} - set(known), set(known)):
        n = edits({" AB ": "ab", "ＡＢ": "ab"}.get(a, a), b)
        if n is not None:
            want[a] = min(want.get(a, (9,)), (n, -known.count(b), b))
    assert {r.value: (r.edits, r.suggestion) for r in got.collect()} == {a: (n, b) for a, (n, _, b) in want.items()}
