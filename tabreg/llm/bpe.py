"""Exact byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word has one encoding, and so one last token.  That token
is the only one of the vocabulary that ends at the prefix, and whose left
neighbour, the last token of the prefix before it, stays apart from it when
both are merged from their bytes.  An automaton with suffix links lists the
tokens ending at each position, a table of merges tells which neighbours stay
apart, and following the last tokens backwards yields the ids.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Callable

import ahocorasick
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tabreg.llm.rows import map_rows

#: Words whose encodings a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 200_000
#: Longer stretches without white space are encoded each time.
LONGEST_REMEMBERED = 60

_SPACE = r"\t-\r \x85\xA0  -     　"
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_SPACES = regex.compile(rf"[{_SPACE}]+")
#: Added to the last character of a word: word ends are symbols of their own.
_END_SHIFT = 0x1000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes texts with a tokenizer file: lower-cased words, marked ends."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.suffix = model["end_of_word_suffix"]
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.specials = regex.compile("|".join(f"({regex.escape(t)})" for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        symbols = {self._symbols(t): i for t, i in model["vocab"].items()}
        self.automaton = ahocorasick.Automaton()
        for key, token in symbols.items():
            self.automaton.add_word(key, (token, len(key)))
        self.automaton.make_automaton()
        #: (left token, right token) -> rank of the rule that joins them
        self.rules: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = (model["vocab"][t] for t in (left, right, left + right))
            self.rules[a, b] = rank
            parts.setdefault(whole, (a, b, rank))
        self.parts = parts
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.apart: dict[int, bool] = {}
        self.words: dict[str, tuple[bytes, str]] = {}
        self.chunks: dict[str, tuple[bytes, str]] = {}

    def _symbols(self, token: str) -> str:
        if token.endswith(self.suffix):
            token = token.removesuffix(self.suffix)
            return token[:-1] + chr(ord(token[-1]) + _END_SHIFT)
        return token

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that lie at one edge of a token while it is merged from
        its bytes, each with the rank of the rule that uses the piece up."""
        edge = self.edges.get((token, side))
        if edge is None:
            piece, edge = token, [(token, float("inf"))]
            while piece in self.parts:
                *halves, rank = self.parts[piece]
                piece = halves[side]
                edge.append((piece, rank))
            self.edges[token, side] = edge
        return edge

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no rule joins pieces across the border of two tokens.

        A rule applies across the border if both pieces still lie there at its
        turn.  Equal rules apply from the left: one inside the left token goes
        first, one inside the right token comes too late.
        """
        apart, rule, starts = True, self.rules.get, self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in starts:
                rank = rule((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    apart = False
        self.apart[left << 32 | right] = apart
        return apart

    def encode_word(self, word: str) -> list[int]:
        """The token ids of one lower-cased word."""
        text = "".join([self.letters[b] for b in word.encode("utf-8", "surrogatepass")])
        text = text[:-1] + chr(ord(text[-1]) + _END_SHIFT)
        tokens, lengths = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        apart = self.apart.get
        for at, (token, length) in self.automaton.iter(text):
            if tokens[at + 1] < 0:
                left = tokens[at + 1 - length]
                if left < 0:
                    fits = at + 1 == length
                elif (fits := apart(left << 32 | token)) is None:
                    fits = self.stay_apart(left, token)
                if fits:
                    tokens[at + 1], lengths[at + 1] = token, length
        ids, at = [], len(text)
        while at:
            ids.append(tokens[at])
            at -= lengths[at]
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        entry = self.words.get(word)
        if entry is None:
            ids = self.encode_word(word)
            self.words[word] = entry = struct.pack(f"<{len(ids)}I", *ids)
        return entry

    def _chunk(self, chunk: str) -> bytes:
        """Encodes a stretch of text without white space."""
        for memory in (self.words, self.chunks):
            if len(memory) >= REMEMBERED_WORDS:
                memory.clear()
        if len(self.apart) >= 3 * REMEMBERED_WORDS:
            self.apart.clear()
        # letter by letter: a final capital sigma has no form of its own here
        plain = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        entry = b"".join([self._word(w) for w in ((plain,) if plain.isascii() and plain.isalpha() else _PIECES.findall(plain))])
        if len(chunk) <= LONGEST_REMEMBERED:
            self.chunks[chunk] = entry
        return entry

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        found: list[bytes] = []
        for piece in self.specials.splititer(text) if any(t in text for t in self.special) else (text,):
            if piece in self.special:
                found.append(struct.pack("<I", self.special[piece]))
            elif piece:
                known = self.chunks.get
                # str.split() also cuts at four control characters that are ordinary text here
                chunks = _SPACES.split(piece) if any(c in piece for c in "\x1c\x1d\x1e\x1f") else piece.split()
                found += [known(c) or self._chunk(c) for c in chunks if c]
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: token strings joined by spaces."""
        names = self.names
        return " ".join([names[i] for i in struct.unpack(f"<{len(ids) // 4}I", ids)])


def _encoder(docs: DataFrame, tokenizer: str | None) -> Callable[[], WordEncoder]:
    """Ships the tokenizer file and returns what loads it on an executor."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    def load() -> WordEncoder:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            return WordEncoder(json.load(f))

    return load


def encode_documents(
    docs: DataFrame, tokenizer: str | None = None, text: str = "text", keeps: tuple[str, ...] | None = None
) -> DataFrame:
    """``docs`` with each text's token ids and the text that these decode to.

    ``tokenizer`` is the path of a tokenizer definition with marked word ends
    (default: ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names); Spark ships the file to the executors.  Adds ``token_ids``
    (binary, little-endian unsigned 32-bit integers) and ``decoded``.  Null and
    empty texts have no ids and decode to the empty string; texts of any length
    are encoded whole.  ``keeps`` limits the columns of ``docs`` that the result
    carries.
    """
    load = _encoder(docs, tokenizer)

    def make():
        encoder = load()

        def encode(columns):
            ids = [encoder.encode(t or "") for t in columns[text]]
            return {"token_ids": ids, "decoded": [encoder.decode(i) for i in ids]}

        return encode

    return map_rows(docs, make, reads=(text,), adds="token_ids binary, decoded string", keeps=keeps)


def decode_documents(
    docs: DataFrame, tokenizer: str | None = None, token_ids: str = "token_ids", keeps: tuple[str, ...] | None = None
) -> DataFrame:
    """``docs`` with ``decoded``, the text of stored token ids.  Null ids decode
    to null; ids that the tokenizer lacks fail the job."""
    load = _encoder(docs, tokenizer)

    def make():
        encoder = load()
        return lambda columns: {"decoded": [None if i is None else encoder.decode(i) for i in columns[token_ids]]}

    return map_rows(docs, make, reads=(token_ids,), adds="decoded string", keeps=keeps)
