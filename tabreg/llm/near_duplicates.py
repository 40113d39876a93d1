"""Near-duplicate documents: SimHash fingerprints linked through Golay codes.

A fingerprint has 64 bits, cut into segments of 23, 23 and 18.  The binary
Golay code has a codeword within 3 bits of any 23-bit word, so two words that
differ in up to 2 bits share a codeword within 4 bits of both (the nearest
one of a word between them).  A segment therefore gets about five keys, the
indices of its nearby codewords, and words with up to 2 differing bits agree
on one of them.

Up to 4 differing bits fall on the segments in one of two ways:

* a segment is free of errors, and another has at most 2: the bits of the
  first with a codeword of the second are a shared key;
* every segment has an error: then one has at most 2 and the others exactly 1
  each, which leaves one of their halves intact: a codeword of the first with
  a half of both others is a shared key.

These keys of 30 to 35 bits find every link.  Rows that share a key are
verified by their real distance, and only as many links leave a group as
connect it.  A group too large for one task is cut into blocks, and each pair
of blocks is compared by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm.rows import map_rows, written

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Generator polynomial of the (23, 12) Golay code: x^11+x^9+x^7+x^6+x^5+x+1.
_GENERATOR = 0b101011100011
#: Segments as (lowest bit, width).
_SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Groups up to this size are compared by shifting, larger ones block by block.
_SMALL_GROUP, _BLOCK = 64, 1024
#: The most fingerprints of one key that a task compares with each other.
GROUP_ROWS = 1 << 14

_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 without words.

    A-Z are lower-cased; words are separated by ASCII white space.  A bit is
    set if it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(_BLANKS).split(b" ")
    words = [w for w in words if w]
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(line[a:b], HASH_SEED) for a, b in zip(starts, stops)]), np.uint8)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # bounded memory for very long texts
        ones += np.unpackbits(hashes[8 * at : 8 * (at + (1 << 16))].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint_documents(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS, keeps: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint of each text as a signed long."""

    def make():
        def run(columns):
            return {"simhash": [h - (h >> 63 << 64) for h in (simhash(t, shingle) for t in columns[text])]}

        return run

    return map_rows(docs, make, reads=(text,), adds="simhash long", keeps=keeps)


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator: 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0)
    return rest


def _errors_by_remainder() -> np.ndarray:
    """For each remainder, all error patterns of up to 4 bits that leave it
    (padded with -1)."""
    errors = np.array([sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(23), k)])
    rest = _remainders(errors)
    order = np.argsort(rest, kind="stable")
    errors, rest = errors[order], rest[order]
    place = np.arange(len(rest)) - np.searchsorted(rest, rest)
    table = np.full((1 << 11, place.max() + 1), -1)
    table[rest, place] = errors
    return table


class GolayKeys:
    """Keys that any two fingerprints within 4 bits share at least once."""

    def __init__(self):
        self.errors = _errors_by_remainder()

    def codewords(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices (12 bits) of all codewords within 4 bits of each word, and
        which of them are there."""
        errors = self.errors[_remainders(words)]
        return (words[:, None] ^ errors) >> 11, errors >= 0

    def of(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(key, row)`` arrays for an array of unsigned fingerprints."""
        segments = [(prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in _SEGMENTS]
        near = [self.codewords(s) for s in segments]
        kind = 0
        for clean, coded in permutations(range(3), 2):
            yield self._keys(kind, segments[clean], near[coded])
            kind += 1
        for coded in range(3):
            others = [k for k in range(3) if k != coded]
            for halves in product((0, 1), repeat=2):
                bits = 0
                for k, upper in zip(others, halves):
                    half = _SEGMENTS[k][1] // 2
                    bits = bits << 12 | (segments[k] >> half if upper else segments[k] & ((1 << half) - 1))
                yield self._keys(kind, bits, near[coded])
                kind += 1

    @staticmethod
    def _keys(kind, exact, near):
        index, there = near
        rows, column = np.nonzero(there)
        return kind << 40 | exact[rows] << 12 | index[rows, column], rows


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` nodes' component under links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            return label


def linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all prints which share a key and lie within
    ``max_bits`` of each other, directly or through others of the chunk.  Rows
    are sorted by key."""
    nodes, at = np.unique(prints, return_inverse=True)
    label = np.arange(len(nodes))
    cuts = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.r_[0, cuts], np.r_[cuts, len(keys)]
    size = ends - starts
    a, b = [], []
    small = np.repeat(size <= _SMALL_GROUP, size)
    for shift in range(1, int(size[size <= _SMALL_GROUP].max(initial=1))):
        near = small[shift:] & (keys[shift:] == keys[:-shift])
        i = np.flatnonzero(near)
        i = i[np.bitwise_count(prints[i] ^ prints[i + shift]) <= max_bits]
        a.append(at[i])
        b.append(at[i + shift])
    if a:
        label = _labels(len(nodes), np.concatenate(a), np.concatenate(b))
    for start, end in zip(starts[size > _SMALL_GROUP], ends[size > _SMALL_GROUP]):
        for first in range(start, end, _BLOCK):
            for second in range(first, end, _BLOCK):
                x, y = slice(first, min(first + _BLOCK, end)), slice(second, min(second + _BLOCK, end))
                i, j = np.nonzero(np.bitwise_count(prints[x, None] ^ prints[None, y]) <= max_bits)
                i, j = label[at[x][i]], label[at[y][j]]
                i, j = i[i != j], j[i != j]
                if len(i):
                    label = _labels(len(nodes), i, j)[label]
    tied = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[tied], nodes[label[tied]]


class _Groups:
    """Takes rows sorted by key in pieces of any size, and gives whole groups of
    up to ``most`` rows, and blocks of half as many rows from larger ones."""

    def __init__(self, most: int | None):
        self.most = most
        self.keys, self.prints = np.empty(0, np.int64), np.empty(0, np.int64)
        self.open: tuple[int, int] | None = None  # a large group's key and rows so far

    def take(self, keys: np.ndarray, prints: np.ndarray, last: bool) -> tuple[tuple, tuple]:
        """``(keys, prints)`` of whole groups, and ``(keys, prints, blocks)``."""
        keys, prints = np.concatenate([self.keys, keys]), np.concatenate([self.prints, prints])
        starts = np.r_[0, np.flatnonzero(np.diff(keys)) + 1][: len(keys)]
        size = np.diff(np.r_[starts, len(keys)])
        before = np.zeros(len(size), np.int64)
        if len(keys) and self.open and self.open[0] == keys[0]:
            before[0] = self.open[1]
        large = (before > 0) | (size > self.most if self.most else False)
        held = 0
        if len(keys) and not last:
            if large[-1]:
                self.open = int(keys[-1]), int(before[-1] + size[-1])
            else:  # the group may go on
                held = size[-1]
        self.keys, self.prints = keys[len(keys) - held :], prints[len(keys) - held :]
        blocks = (np.arange(len(keys)) + np.repeat(before - starts, size)) // max(1, (self.most or 0) // 2)
        cut = np.repeat(large, size)
        whole = ~cut
        whole[len(keys) - held :] = False
        return (keys[whole], prints[whole]), (keys[cut], prints[cut], blocks[cut])


def _verified(keyed: DataFrame, max_bits: int, most: int | None) -> DataFrame:
    """Links ``(a, b)`` within the groups of one ``key``; rows of groups larger
    than ``most`` come back instead, as ``a`` with ``key`` and ``block``."""

    def run(batches):
        groups, waiting, rows = _Groups(most), [], 0

        def compared(last):
            keys, prints = (np.concatenate([np.empty(0, np.int64), *(b.column(i).to_numpy() for b in waiting)]) for i in (0, 1))
            waiting.clear()
            (keys, prints), (cut_keys, cut_prints, blocks) = groups.take(keys, prints, last)
            a, b = linked(keys, prints.view(np.uint64), max_bits) if len(keys) else (prints, prints)
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), none, none], names=names)
            yield pa.RecordBatch.from_arrays([pa.array(cut_prints), pa.nulls(len(blocks), pa.int64()), pa.array(cut_keys), pa.array(blocks)], names=names)

        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= max(1 << 19, len(groups.keys)):
                yield from compared(last=False)
                rows = 0
        yield from compared(last=True)

    names = ["a", "b", "key", "block"]
    schema = T.StructType([T.StructField(n, T.LongType()) for n in names])
    return keyed.select("key", "simhash").repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``simhash`` that connect
    all fingerprints within ``max_bits`` (at most 4) of each other.

    Groups of more than ``group_rows`` fingerprints with one key pass through a
    task without being held or compared there.  Their blocks then meet in
    pairs, each pair with a key of its own.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find links of up to {MAX_BITS} bits")

    def keyed(batches):
        keys = GolayKeys()
        for batch in batches:
            signed = batch.column(0).to_numpy()
            for at in range(0, len(signed), 1 << 15):
                part = signed[at : at + (1 << 15)]
                for key, rows in keys.of(part.view(np.uint64)):
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[rows])], names=["key", "simhash"])

    keys = prints.select("simhash").distinct().mapInArrow(keyed, "key long, simhash long")
    found = written(_verified(keys, max_bits, group_rows), "compared")
    links, cut = found.where("key is null").select("a", "b"), found.where("key is not null")
    # a join by key alone would bring a large group back into one task
    blocks = cut.groupBy("key").agg(F.max("block").alias("last")).select("key", "last", F.explode(F.sequence(F.lit(0), "last")).alias("block"))
    pairs = (
        cut.join(blocks, ["key", "block"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .where("other <> block")
        .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), F.col("a").alias("simhash"))
    )
    return links.union(_verified(pairs, max_bits, None).select("a", "b")).distinct()


def _with_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` beside the one row of ``facts`` for their ``key``, where
    ``facts`` says in ``copies`` how many rows have that key.

    Keys that hold more than a partition's share of all rows are fewer than the
    partitions.  Their facts are broadcast, so that their rows stay spread.
    """
    share = rows.count() / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent, others = facts.where(F.col("copies") > share).drop("copies"), facts.where(F.col("copies") <= share).drop("copies")
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).union(rest.join(others, key))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``, the
    component named by its smallest node.

    Alternates two steps until nothing changes: tie each node's larger
    neighbours to its smallest neighbour, then its smaller ones.  Every path
    shrinks by half or more, so few rounds are needed; each round is written
    to shared storage.
    """

    def beside_lowest(edges):
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("copies"))
        return _with_facts(edges, lowest, "a")

    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = (0, None)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = beside_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        larger = written(larger, "links")
        smaller = beside_lowest(larger).select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = written(smaller.distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``simhash`` and ``component_id`` of every document: the
    smallest key that links of up to ``max_bits`` reach from it, itself
    included.

    Equal texts have equal fingerprints; null and blank texts have fingerprint
    0 and are linked like any other.  Repeated rows stay repeated.  Null keys
    are passed over when the smallest is taken.
    """
    prints = written(fingerprint_documents(docs.select(key, text), text, shingle, keeps=(key,)), "simhash")
    nodes = prints.groupBy("simhash").agg(F.min(key).alias("first"), F.count("*").alias("copies"))
    parts = connected_components(fingerprint_links(prints, max_bits))
    named = nodes.join(parts, nodes["simhash"] == parts["node"])
    first = named.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("copies"))
    named = _with_facts(written(named.select("simhash", "component"), "members"), first, "component").select("simhash", F.col("component_id").alias("joined"))
    alone = nodes.join(named, "simhash", "left").select("simhash", F.coalesce("joined", "first").alias("component_id"), "copies")
    return _with_facts(prints, written(alone, "groups"), "simhash").select(key, "simhash", "component_id")
