"""Secret spans against a plain Python version, on random and very long texts.

All credentials here are random or made up for the tests.
"""

from __future__ import annotations

import re
from math import log2
from random import Random

import pytest

from tabreg.llm.secrets import CANDIDATE, LEAST_ENTROPY, PATTERNS, PLACEHOLDER, SAMPLES, WINDOW, find_secrets, redact_secrets

KEY = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WORDS = ["password=", "Token: ", "secret", "api_key = '", "AKIA", "example", "sample", "-", "_", "/", " ", " ", "\n", "é", "😀", "word", "Words", "2024", "0a1b2c3d", "="]


def entropy(part):
    return -sum(part.count(c) / len(part) * log2(part.count(c) / len(part)) for c in set(part))


def is_random(string):
    if re.fullmatch("[A-Za-z/_=+-]*|[0-9]+", string) or re.fullmatch("[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", string):
        return False
    if re.fullmatch("([a-z]+|[0-9]+)([/_-]+([A-Za-z]+|[0-9]+))*", string):
        return False
    kind = "hex" if re.fullmatch("[0-9A-Fa-f]+", string) else "alnum" if re.fullmatch("[0-9A-Za-z]+", string) else "base64"
    return max((entropy(string[i : i + WINDOW]) for i in range(len(string) - WINDOW + 1)), default=0) >= LEAST_ENTROPY[kind] - 1e-9


def plain_spans(text):
    known = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text)
        if len(m[group]) >= least
    ]
    other = [(m.start(), len(PATTERNS), m.end(), "entropy") for m in re.finditer(CANDIDATE, text) if any(map(is_random, re.split(SAMPLES, m[0])))]
    return sorted(known + [o for o in other if not any(k[0] <= o[0] and o[2] <= k[2] for k in known)])


def test_spans_equal_a_plain_version(spark):
    random = Random(11)

    def piece():
        return random.choice(WORDS) if random.random() < 0.75 else "".join(random.choices(KEY, k=random.randrange(40)))

    texts = ["".join(piece() for _ in range(random.randrange(40))) for _ in range(1500)]
    texts += ["".join(piece() for _ in range(9000)), " ".join("password=12345678" for _ in range(2000))]
    found = {r.text: [tuple(s) for s in r.secrets] for r in find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert sum(map(len, found.values())) > 3000
    for text, spans in found.items():
        assert spans == plain_spans(text), text
    for r in redact_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")).collect():
        out, at = [], 0
        for start, _, end, _ in plain_spans(texts[r.i]):
            if start >= at:
                out += [texts[r.i][at:start], PLACEHOLDER]
            at = max(at, end)
        assert r.text == "".join([*out, texts[r.i][at:]])


@pytest.mark.parametrize("text, spans", [
    ("ab-" * 330_000 + "1", 0),
    ("ab-1-" * 200_000 + "ab", 0),
    ("".join(Random(1).choices(KEY, k=1_000_000)), 1),
    ("token=abcdefgh1 " * 60_000, 60_000),
])
def test_time_grows_with_the_text(spark, text, spans):
    """A million characters take seconds, as one word or in many secrets."""
    assert len(find_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets) == spans
