"""Fill-in-the-middle transformation of documents.

A model learns to fill gaps from documents whose middle is moved to the end.
The cuts lie between tokens (runs of ASCII letters, or single other
characters), at places that follow from the document's key.

Tokens are counted by content-defined chunks.  A rolling hash over the last
few characters says where a text is cut into chunks, so passages that occur in
many documents are cut alike wherever they stand.  A worker remembers a
summary of each chunk by its content: how many tokens it has, and whether it
begins and ends inside a word.  Adding these up gives the token counts at all
chunk borders; only the chunks that hold a cut are looked at again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, so many stay as they are; of 100 others, so many put the suffix first.
PLAIN_OF_100, SUFFIX_FIRST_OF_100 = 10, 20

#: The rolling hash covers 2^WINDOW_BITS characters; about one place in
#: 2^CHUNK_BITS is a chunk border.
WINDOW_BITS, CHUNK_BITS = 4, 8
LEAST_CHUNK, LONGEST_CHUNK = 32, 4096
#: Characters whose chunk summaries a worker remembers.
REMEMBERED_CHARACTERS = 16_000_000

_TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]")
_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end.

    The hash of the 16 characters before a place is the sum of their codes
    times powers of an odd number; it is built for all places at once by
    adding halves of the window.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolling = codes * np.uint32(0x9E3779B1)
    factor = 0x01000193
    for half in (1 << b for b in range(WINDOW_BITS)):
        shifted = rolling[:-half] * np.uint32(pow(factor, half, 1 << 32))
        rolling = rolling.copy()
        rolling[half:] += shifted
    ends, last = [], 0
    for at in (np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist():
        if at - last >= LEAST_CHUNK:
            ends.extend(range(last + LONGEST_CHUNK, at, LONGEST_CHUNK))
            ends.append(at)
            last = at
    ends.extend(range(last + LONGEST_CHUNK, len(text), LONGEST_CHUNK))
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)]


class TokenCounter:
    """Token counts at the chunk borders of texts."""

    def __init__(self, remembered: int = REMEMBERED_CHARACTERS):
        self.remembered = remembered
        self.room = remembered
        self.known: dict[str, tuple[int, bool, bool]] = {}

    def summary(self, chunk: str) -> tuple[int, bool, bool]:
        """The tokens of a chunk on its own, and whether a letter comes first
        and last.  Chunks are the same only if all their characters are."""
        found = self.known.get(chunk)
        if found is None:
            found = len(_TOKEN.findall(chunk)), chunk[0] in _LETTERS, chunk[-1] in _LETTERS
            self.room -= len(chunk)
            if self.room < 0:
                self.known.clear()
                self.room = self.remembered
            self.known[chunk] = found
        return found

    def borders(self, text: str) -> tuple[list[int], list[int]]:
        """The ends of the text's chunks, and the tokens that begin before
        each.  A word over a border counts once."""
        if not text:
            return [0], [0]
        ends, totals = chunk_ends(text), []
        start, total, in_word = 0, 0, False
        for end in ends:
            count, letter_first, letter_last = self.summary(text[start:end])
            total += count - (in_word and letter_first)
            totals.append(total)
            start, in_word = end, letter_last
        return ends, totals


def token_end(text: str, tokens: int, ends: list[int], totals: list[int]) -> int:
    """Where the first ``tokens`` tokens of a text end."""
    if not tokens:
        return 0
    chunk = bisect_left(totals, tokens)
    start, before = (ends[chunk - 1], totals[chunk - 1]) if chunk else (0, 0)
    if chunk and text[start - 1] in _LETTERS:
        while start < len(text) and text[start] in _LETTERS:
            start += 1
    for _ in range(tokens - before):
        start = _TOKEN.match(text, start).end()
    return start


def draws(key: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that follow from the key; null counts as empty."""
    digits = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str | None, key: object, counter: TokenCounter, seed: int = 1) -> tuple[int, str, int | None, int | None, str]:
    """``(tokens, form, prefix characters, middle characters, output)``."""
    text = text or ""
    ends, totals = counter.borders(text)
    first, second, whether, order = draws(key, seed)
    n = totals[-1]
    if not text or whether % 100 >= 100 - PLAIN_OF_100 or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    low, high = (token_end(text, cut, ends, totals) for cut in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < SUFFIX_FIRST_OF_100:
        return n, "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def move_middles(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, keeps: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``, the text to train on.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``.  Plain texts stay as they are: a share of all, those that hold
    one of the marks, and empty ones; null counts as empty.  Texts of any length
    are cut whole.  Rows with equal keys and texts have equal outputs.  Columns
    named like an added one are replaced; ``keeps`` limits the others.
    """

    def make():
        counter = TokenCounter()

        def run(columns):
            rows = [rearrange(t, k, counter, seed) for t, k in zip(columns[text], columns[key])]
            names = ("n_tokens", "form", "prefix_chars", "middle_chars", "output")
            return {name: [row[i] for row in rows] for i, name in enumerate(names)}

        return run

    adds = "n_tokens long, form string, prefix_chars long, middle_chars long, output string"
    return map_rows(docs, make, reads=(text, key), adds=adds, keeps=keeps)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring(output, F.instr(output, start) + len(start), F.length(output)), end, 1)

    last = F.substring(output, F.instr(output, MIDDLE) + len(MIDDLE), F.length(output))
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), last, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), last, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
