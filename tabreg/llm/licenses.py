"""License scans: ordered signature rules over a text's words.

Every rule is a pattern over lower-cased words joined by single spaces, so
"CC BY-SA 4.0" reads ``cc by sa 4 0``.  Hand-written rules know license texts,
notices and short names; others are built from license families, their
versions and the ways to name them.  A rule runs only on texts that hold its
keyword.  Detections may overlap: one that lies within another
of the same or a higher priority is suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabreg.llm.decontamination import words_of
from tabreg.llm.license_rules import BARE_NAMES, LICENSE_TEXTS, NOTICES, SHORT_NAMES
from tabreg.llm.rows import map_rows

#: Phrases whose every place is reported, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: label: (keyword, full name, short name or nothing, versions).  Names are
#: patterns over words.
FAMILIES = {
    "gpl": ("general", "general public licen[sc]e", "", ("1", "2", "3")),
    "gpl-short": ("gpl", "gnu gpl", "gpl ?v?(?=[123] )", ("1", "2", "3")),
    "lgpl": ("lesser", "(?:lesser|library) general public licen[sc]e", "", ("2", "2.1", "3")),
    "agpl": ("affero", "affero general public licen[sc]e", "", ("1", "3")),
    "apache": ("apache", "apache (?:software )?licen[sc]e", "apache(?= 2 0)", ("1.0", "1.1", "2.0")),
    "mit": ("mit", "mit licen[sc]e", "mit licensed", ()),
    "bsd": ("bsd", "bsd licen[sc]e", "bsd (?:style|licensed)", ()),
    "bsd-2-clause": ("bsd", "(?:2|two) clause bsd(?: licen[sc]e)?", "bsd 2 clause", ()),
    "bsd-3-clause": ("bsd", "(?:3|three) clause bsd(?: licen[sc]e)?", "bsd 3 clause", ()),
    "mpl": ("mozilla", "mozilla public licen[sc]e", "", ("1.0", "1.1", "2.0")),
    "epl": ("eclipse", "eclipse public licen[sc]e", "", ("1.0", "2.0")),
    "cddl": ("cddl", "cddl", "", ("1.0", "1.1")),
    "eupl": ("eupl", "eupl", "", ("1.0", "1.1", "1.2")),
    "artistic": ("artistic", "artistic licen[sc]e", "", ("1.0", "2.0")),
    "isc": ("isc", "isc licen[sc]e", "", ()),
    "zlib": ("zlib", "zlib licen[sc]e", "", ()),
    "bsl": ("boost", "boost software licen[sc]e", "", ("1.0",)),
    "ofl": ("font", "open font licen[sc]e", "", ("1.0", "1.1")),
    "odbl": ("database", "open database licen[sc]e", "odbl", ("1.0",)),
    "fdl": ("documentation", "free documentation licen[sc]e", "", ("1.1", "1.2", "1.3")),
    "unlicense": ("unlicense", "unlicense", "", ()),
    "wtfpl": ("wtfpl", "wtfpl", "", ("1", "2")),
    "public-domain": ("domain", "public domain dedication", "", ()),
    "cc0": ("cc0", "cc0", "", ("1.0",)),
    "copyright": ("copyright", "copyright (?:c |© )?(?:19|20)[0-9][0-9]", "", ()),
    "proprietary": ("proprietary", "proprietary and confidential", "proprietary licen[sc]e", ()),
}
#: Creative Commons conditions, short and in words, and their versions.
COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Words before a name that grant the license, and their keyword-free pattern.
GRANT = "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?"
SPDX_TAG = "spdx license identifier "


@dataclass(frozen=True)
class Rule:
    """A signature; of two rules, the one with the higher priority prevails."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    confidence: float


def signature_rules() -> list[Rule]:
    """All rules, most specific first: license texts and notices, then grants
    before names alone, versions before unversioned names, full names before
    short ones."""
    rules = []

    def written(label, keyword, pattern, priority):
        rules.append(Rule(label, f" {keyword}".encode(), re.compile(f" {pattern}(?= )".encode()), priority, min(1.0, 0.3 + priority / 10)))

    for priority, known in ((9, LICENSE_TEXTS), (8, NOTICES), (3, SHORT_NAMES)):
        for label, keyword, pattern in known:
            written(label, keyword, pattern, priority)
    for label, keyword, pattern in SHORT_NAMES:
        written(label, keyword, f"(?:{GRANT}|{SPDX_TAG}){pattern}", 7)
    for label, name in BARE_NAMES:
        written(label, name, f"(?:{GRANT}|{SPDX_TAG}){name}", 5)

    def add(label, keyword, name, versions, short):
        for version in (*versions, None):
            tail = "" if version is None else r" (?:licen[sc]e )?(?:version |v ?)?" + version.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if version.endswith(".0") or "." not in version else "")
            for grant in (True, False):
                priority = 4 * grant + 2 * (version is not None) + (not short)
                pattern = re.compile(f" {GRANT if grant else ''}{name}{tail}(?= )".encode())
                full = label.removesuffix("-short") + (f"-{version}" if version else "")
                rules.append(Rule(full, f" {keyword}".encode(), pattern, priority, 0.3 + priority / 10))

    for label, (keyword, name, short, versions) in FAMILIES.items():
        add(label, keyword, name, versions, short=False)
        if short:
            add(label, keyword, short, versions, short=True)
    for terms, words in COMMONS.items():
        add(f"cc-{terms}", "cc by", f"cc {terms.replace('-', ' ')}", COMMONS_VERSIONS, short=True)
        add(f"cc-{terms}", "creative commons", f"creative commons {words}", COMMONS_VERSIONS, short=False)
    return sorted(rules, key=lambda r: -r.priority)


def outermost(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections ``(start, end, rule)`` that lie within no other of at least
    their priority (of equal spans, the first by priority and label)."""
    kept, reach = [], {}
    for start, end, rule in sorted(found, key=lambda d: (d[0], -d[1], -d[2].priority, d[2].label)):
        if not any(priority >= rule.priority and until >= end for priority, until in reach.items()):
            kept.append((start, end, rule))
        reach[rule.priority] = max(end, reach.get(rule.priority, 0))
    return kept


class LicenseScanner:
    """Applies the base phrases and the signature rules to one text."""

    def __init__(self):
        self.by_keyword: dict[bytes, list[Rule]] = {}
        for rule in signature_rules():
            self.by_keyword.setdefault(rule.keyword, []).append(rule)
        self.phrases = {f" {phrase} ".encode(): label for phrase, label in BASE_PHRASES.items()}

    def scan(self, text: str | None) -> dict:
        words = words_of(text)
        line = b" " + b" ".join(words) + b" "
        places = []
        for phrase, label in self.phrases.items():
            at = line.find(phrase)
            while at >= 0:
                places.append((at, label, phrase.count(b" ") - 1))
                at = line.find(phrase, at + 1)
        found = [
            (m.start(), m.end(), rule)
            for keyword, rules in self.by_keyword.items()
            if keyword in line
            for rule in rules
            for m in rule.pattern.finditer(line)
        ]
        places.sort()
        kept = outermost(found)
        phrases = [{"label": label, "first_word": first, "n_words": n} for first, (_, label, n) in zip(word_numbers(line, places), places)]
        signatures = [
            {"label": rule.label, "first_word": first, "n_words": line.count(b" ", start, end), "confidence": rule.confidence}
            for first, (start, end, rule) in zip(word_numbers(line, kept), kept)
        ]
        return {"n_words": len(words), "phrases": phrases, "signatures": signatures}


def word_numbers(line: bytes, spans: list[tuple]) -> Iterator[int]:
    """The number of the word that begins at each span's start; spans are in
    order, and counting goes on from one to the next."""
    at = number = 0
    for start, *_ in spans:
        number += line.count(b" ", at, start)
        at = start
        yield number


def scan_licenses(docs: DataFrame, text: str = "text", keeps: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` with the license statements found in each text.

    Adds ``n_words``; ``phrases``, every place of a base phrase (``label``,
    ``first_word`` counted from 0, ``n_words``); and ``signatures``, the rule
    detections that no other contains, with a ``confidence`` up to 1.  Null
    texts have no words; texts of any length are scanned whole.  ``keeps`` limits the columns the result carries.
    """

    def make():
        scanner = LicenseScanner()

        def scan(columns):
            rows = [scanner.scan(t) for t in columns[text]]
            return {name: [r[name] for r in rows] for name in ("n_words", "phrases", "signatures")}

        return scan

    return map_rows(
        docs,
        make,
        reads=(text,),
        adds="n_words long, phrases array<struct<label:string,first_word:long,n_words:long>>, "
        "signatures array<struct<label:string,first_word:long,n_words:long,confidence:double>>",
        keeps=keeps,
    )
