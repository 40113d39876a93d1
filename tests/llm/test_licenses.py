"""License signatures of common license texts, notices and names."""

from __future__ import annotations

import re
from random import Random
from time import perf_counter

import pytest

from tabreg.llm.licenses import BASE_PHRASES, LicenseScanner, outermost, signature_rules

SCANNER = LicenseScanner()


def labels(text):
    return [s["label"] for s in SCANNER.scan(text)["signatures"]]


@pytest.mark.parametrize("text, label", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\")", "mit"),
    ("1. Redistributions of source code must retain the above copyright notice, this list", "bsd"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived", "bsd-3-clause"),
    ("// SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2"), ("GPLv3", "gpl-3"), ("GPL-3.0-or-later", "gpl-3"),
    ("LGPL-2.1", "lgpl-2.1"), ("AGPL-3.0", "agpl-3"), ("MPL-2.0", "mpl-2.0"), ("This work is licensed under MIT.", "mit"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\")", "apache-2.0"),
    ("under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License", "gpl-2"),
    ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "cc-by-nc-sa"), ("It is in the public domain", "public-domain"),
])
def test_known_statements(text, label):
    assert labels(text) == [label]


@pytest.mark.parametrize("text", ["Not in the public domain", "Komm mit mir", "apache helicopters", "the general public", "licensed practitioners", None, "", "x" * 50_000])
def test_other_texts_have_no_signature(text):
    assert labels(text) == []


def test_words_are_numbered_as_in_a_plain_count():
    random = Random(9)
    for _ in range(200):
        text = " ".join(random.choices(["CC", "by", "general", "public", "license", "all", "rights", "reserved", "MIT-licensed", "GPLv3", "é", "--"], k=40))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        want = sorted((i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split())
        found = SCANNER.scan(text)
        assert [(p["first_word"], p["label"]) for p in found["phrases"]] == want
        assert all(words[s["first_word"]] in text.lower() and s["first_word"] + s["n_words"] <= len(words) for s in found["signatures"])


def test_contained_detections_give_way():
    rules = sorted(signature_rules(), key=lambda r: r.priority)
    low, high = rules[0], rules[-1]
    assert [d[:2] for d in outermost([(0, 9, high), (2, 5, low), (7, 12, low)])] == [(0, 9), (7, 12)]
    assert [d[:2] for d in outermost([(0, 9, low), (2, 5, high)])] == [(0, 9), (2, 5)]
    assert len(rules) > 300


def test_time_grows_with_the_text():
    start = perf_counter()
    assert len(SCANNER.scan("cc by " * 170_000)["phrases"]) == 170_000
    assert len(SCANNER.scan("may not be copied by us or them " * 30_000 + "without permission")["phrases"]) == 0
    assert perf_counter() - start < 20
