"""Benchmark decontamination: find test questions and answers inside documents.

Texts are compared as sequences of words: A-Z lower-cased, split at every
other ASCII character that is not a digit or letter.  All windows of
consecutive item words go into one Aho-Corasick automaton whose alphabet is
the items' vocabulary (one code point per word), so a document is scanned
once whatever the number of items, and a match is a range of words that maps
back to character offsets in the original text.
"""

from __future__ import annotations

import math
import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import map_rows, written

#: Consecutive item words that make a match.
WINDOW_WORDS = 10
#: Item text held by one automaton (about 100 bytes of automaton each).
#: Larger benchmarks are scanned for in several passes.
BLOCK_BYTES = 2 << 20

_SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())
_TO_WORDS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Code points for words start above the one that stands for unknown words.
_UNKNOWN, _FIRST, _SURROGATES = "\0", 1, range(0xD800, 0xE000)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_WORDS).split()


def _code_point(rank: int) -> str:
    n = rank + _FIRST
    return chr(n if n < _SURROGATES.start else n + len(_SURROGATES))


class ItemScanner:
    """Finds every window of the given ``(item_id, text)`` pairs in a text."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.codes: dict[bytes, str] = {}
        windows: dict[str, set[str]] = {}
        for item, text in items:
            coded = "".join(self.codes.setdefault(w, _code_point(len(self.codes))) for w in words_of(text))
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                windows.setdefault(coded[i : i + window], set()).update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton()
        for key, ids in windows.items():
            self.automaton.add_word(key, (len(key), ids))
        self.automaton.make_automaton()
        self.empty = not windows

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges ``[first, end)`` covered by windows, and the items found."""
        ranges: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.empty:
            code = self.codes.get
            for last, (length, ids) in self.automaton.iter("".join([code(w, _UNKNOWN) for w in words])):
                ranges.append((last + 1 - length, last + 1))
                found |= ids
        return merged(ranges), found


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    keeps: tuple[str, ...] | None = None,
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    ``items`` has ``item_id`` and ``text``.  An item shorter than ``window``
    words must occur as a whole; one without words never matches.  Adds
    ``n_words``, ``passages`` (word range ``first_word`` to ``end_word`` and
    character range ``start`` to ``end`` in the original text, ends exclusive)
    and ``item_ids`` (as strings, sorted).  A null text has no words; an item
    with a null id still marks passages but is not listed.  ``keeps`` limits
    the columns of ``docs`` that the result carries.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    out = docs.withColumns(
        {"passages": F.lit(None).cast("array<struct<first_word:long,end_word:long,start:long,end:long>>"), "item_ids": F.lit(None).cast("array<string>")}
    )
    for block in range(blocks):
        held = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        known = docs.sparkSession.sparkContext.broadcast(held)

        def make(known=known):
            scanner = ItemScanner(known.value, window)

            def scan(columns):
                rows = {"n_words": [], "passages": [], "item_ids": []}
                for body, before, ids in zip(columns[text], columns["passages"], columns["item_ids"]):
                    words = words_of(body)
                    ranges, found = scanner.scan(words)
                    if before:
                        ranges = merged(ranges + [(p["first_word"], p["end_word"]) for p in before])
                    spans = [m.span() for m in _WORD.finditer(body)] if ranges else []
                    rows["n_words"].append(len(words))
                    rows["passages"].append(
                        [{"first_word": a, "end_word": b, "start": spans[a][0], "end": spans[b - 1][1]} for a, b in ranges]
                    )
                    rows["item_ids"].append(sorted(found.union(ids or ())))
                return rows

            return scan

        out = map_rows(
            out,
            make,
            reads=(text, "passages", "item_ids"),
            adds="n_words long, passages array<struct<first_word:long,end_word:long,start:long,end:long>>, item_ids array<string>",
            keeps=keeps if block + 1 == blocks else None,
        )
        if block + 1 < blocks:
            out = written(out, "benchmark-passages")
    return out
