"""Language identification by cross-parsing entropy.

A text is cut greedily into the longest phrases that occur in a sample of
each language; a language whose sample shares the text's spelling needs few,
long phrases.  The sample's substrings are the paths of a suffix automaton,
stored as a table with one entry per state and letter, so that numpy follows
thousands of stretches of text at once, one letter at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import map_rows

#: Bound on what is learned from: documents per language, and characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 64, 400
#: Texts are parsed in stretches of so many bytes; each begins a new phrase.
STRETCH = 256
#: Shorter texts hold few phrases, so they are parsed from several starts.
SHORT, STARTS = 160, 8
#: Prediction for texts without a letter.
UNDETERMINED = "und"

#: Stretches that would leave a passage without letters.
_NO_LETTERS = r"[\x00-@\[-`{-\x7F]+|[^\p{L}\p{M}]{3,}"
_PAD, _SPACE, _FIRST = 0, 1, 2
_TO_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters_of(text: str | None) -> bytes:
    """Lower-cased letters of a text in UTF-8, runs of other ASCII characters
    as one space; empty if it has no letter."""
    if not text or (not text.isascii() and not any(map(str.isalpha, text))):
        return b""
    return b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_TO_LETTERS).split())


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton whose paths from state 0 spell exactly the
    substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[target] > length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return moves


class CrossParser:
    """Counts the phrases each language's sample needs for a text."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        symbols = sorted({*b"".join(samples.values())} - {32})
        self.width = len(symbols) + _FIRST + 1  # the last symbol stands for bytes no sample has
        self.symbol = np.full(256, self.width - 1, np.uint8)
        self.symbol[symbols] = np.arange(_FIRST, _FIRST + len(symbols))
        self.symbol[32] = _SPACE
        self.tables, self.weight = [], []
        for language in self.languages:
            moves = suffix_automaton(samples[language])
            start = np.zeros(self.width, np.int32)
            for c, to in moves[0].items():
                start[self.symbol[c]] = to
            # without a transition the phrase ends (odd entries) and the letter begins the next one
            table = np.tile((start * self.width) << 1 | 1, (len(moves), 1))
            for state, row in enumerate(moves):
                for c, to in row.items():
                    table[state, self.symbol[c]] = (to * self.width) << 1
            table[:, _PAD] = 0
            self.tables.append(table.ravel())
            self.weight.append(np.log2(len(samples[language]) + 2))

    def parse(self, texts: list[bytes]) -> np.ndarray:
        """Phrases per letter times the log of the sample's length, for each
        text (rows) and language: an estimate of bits per letter."""
        pieces, sizes = [], []
        for text in texts:
            starts = [text[i:] for i in range(STARTS)] if 0 < len(text) < SHORT else [text]
            size = 0
            for part in starts:
                whole = -(-len(part) // STRETCH) * STRETCH
                pieces.append(part.ljust(whole, b"\0"))
                size += whole // STRETCH
            sizes.append(size)
        held = np.frombuffer(b"".join(pieces), np.uint8)
        letters = np.where(held == 0, _PAD, self.symbol[held]).reshape(-1, STRETCH).T.astype(np.int32, order="C")
        owner = np.repeat(np.arange(len(texts)), sizes)
        used = np.bincount(owner, weights=(letters != _PAD).sum(axis=0), minlength=len(texts))
        out = np.zeros((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            at = np.zeros(letters.shape[1], np.int32)
            phrases = np.zeros(letters.shape[1], np.int32)
            for row in letters:
                step = table[at + row]
                phrases += step & 1
                at = step >> 1
            out[:, k] = np.bincount(owner, weights=phrases, minlength=len(texts)) * self.weight[k]
        return out / np.maximum(used, 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and the relative lead over the next one."""
        letters = [letters_of(t) for t in texts]
        bits = self.parse(letters)
        best = bits.argmin(axis=1)
        order = np.sort(bits, axis=1)
        second = order[:, 1] if len(self.languages) > 1 else order[:, 0] + 1
        lead = np.clip(1 - order[:, 0] / np.maximum(second, 1e-9), 0, 1)
        known = [bool(x) for x in letters]
        return (
            [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
            [float(x) if k else 0.0 for x, k in zip(lead, known)],
        )


def language_samples(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> dict[str, bytes]:
    """A bounded sample of letters for each language: one passage each of up to
    ``SAMPLE_DOCUMENTS`` documents spread over the keys' hashes.

    The passage lies anywhere in the document, as the key's hash says, so that
    headers which documents share don't fill the sample.
    """
    usable = labelled.where(F.col(language).isNotNull() & F.col(key).isNotNull() & F.col(text).rlike(r"\p{L}"))
    h = F.xxhash64(key, F.lit("sample"))
    chosen = (
        usable.groupBy(language, F.pmod(h, F.lit(SAMPLE_DOCUMENTS)))
        .agg(F.min(F.struct(h.alias("h"), F.col(key))).alias("first"))
        .select(F.col(language).alias("of"), F.col(f"first.{key}").alias("chosen"))
    )
    letters = F.regexp_replace(text, _NO_LETTERS, " ")
    place = F.pmod(F.xxhash64(key, F.lit("place")), F.greatest(F.length(letters) - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    # SAMPLE_DOCUMENTS rows per language at most
    rows = (
        usable.join(F.broadcast(chosen), (F.col(key) == F.col("chosen")) & (F.col(language) == F.col("of")))
        .select(language, F.col(key).alias("k"), F.substring(letters, place.cast("int"), F.lit(SAMPLE_CHARS)).alias("t"))
        .groupBy(language, "k").agg(F.min("t").alias("t"))
        .collect()
    )
    samples: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r[0], r[1])):
        if letters := letters_of(row["t"]):
            samples.setdefault(row[0], []).append(letters)
    return {k: b" ".join(v) for k, v in samples.items()}


def identify_language(
    docs: DataFrame, samples: dict[str, bytes], text: str = "text", keeps: tuple[str, ...] | None = None
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, the relative lead
    over the second language).

    Null texts, texts without a letter, and all texts if there are no samples,
    get ``und`` and 0.  ``keeps`` limits the columns of ``docs`` that the
    result carries.
    """
    sent = docs.sparkSession.sparkContext.broadcast(samples)

    def make():
        parser = CrossParser(sent.value) if sent.value else None

        def identify(columns):
            texts = columns[text]
            languages, scores = parser.predict(texts) if parser else ([UNDETERMINED] * len(texts), [0.0] * len(texts))
            return {"lang_pred": languages, "score": scores}

        return identify

    return map_rows(docs, make, reads=(text,), adds="lang_pred string, score double", keeps=keeps)
