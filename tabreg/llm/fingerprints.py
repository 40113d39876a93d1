"""Document fingerprints: one-permutation MinHash, natively in Spark.

Each shingle of five words is hashed once.  The hash's high bits choose one of
128 bins and every bin keeps its smallest hash.  An empty bin borrows from the
occupied bin that a fixed random order of the bins puts first for it (optimal
densification), so equal sets fill equally.  Of each bin only the lowest 4
bits are stored, packed 16 bins to a long.  Two random bins agree in 4 bits
once in 16 times; the likeness corrects for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.expressions import computed_once

SHINGLE_WORDS = 5
BIN_BITS, STORED_BITS = 7, 4
BINS = 1 << BIN_BITS
BINS_PER_LONG = 64 // STORED_BITS

#: Documents per bucket when neighbours are looked up, and the most buckets.
BUCKET_ROWS, MAX_BUCKETS, QUANTILES = 32, 1 << 16, 64


def _bin(h: Column) -> Column:
    """The bin of a hash, from -64 to 63: sorted hashes are sorted by bin."""
    return F.shiftright(h, 64 - BIN_BITS)


def _hashes(words: Column, shingle: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - shingle + 1, F.lit(1)))
    return F.sort_array(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, shingle))))


def _smallest_by_bin(hashes: Column) -> Column:
    """The first hash of each bin that has one."""
    return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))


def _filled(kept: Column) -> Column:
    """One hash for every bin, empty bins borrowing theirs."""

    def borrowed(b: Column) -> Column:
        return F.array_min(F.transform(kept, lambda h: F.struct(F.xxhash64(b, _bin(h)), h.alias("hash"))))["hash"]

    def fill(own: Column) -> Column:
        bins = F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long"))
        return F.transform(bins, lambda b: F.coalesce(F.try_element_at(own, b), borrowed(b)))

    return F.when(F.size(kept) == BINS, kept).otherwise(computed_once(F.map_from_arrays(F.transform(kept, _bin), kept), fill))


def _packed(values: Column) -> Column:
    def pack(k: Column) -> Column:
        low = F.lit((1 << STORED_BITS) - 1).cast("long")
        part = F.slice(values, k * BINS_PER_LONG + 1, BINS_PER_LONG)
        return F.aggregate(part, F.lit(0).cast("long"), lambda held, v: F.shiftleft(held, STORED_BITS).bitwiseOR(v.bitwiseAND(low)))

    return F.transform(F.sequence(F.lit(0), F.lit(BINS // BINS_PER_LONG - 1)), pack)


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Packed fingerprint of a text: 8 longs, or an empty array if it has no
    words.  Words are runs of letters and digits in any case; a text shorter
    than a shingle is one shingle."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def build(words: Column) -> Column:
        kept = computed_once(_hashes(words, shingle), _smallest_by_bin)
        full = computed_once(kept, lambda k: computed_once(_filled(k), _packed))
        return F.when(F.size(words) > 0, full).otherwise(F.array().cast("array<long>"))

    return computed_once(words, build)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from 0 to 1.

    The share of bins that agree is corrected for those that agree by chance.
    Two texts without words are alike, one without words is unlike any other.
    """
    ones = F.lit(sum(1 << i for i in range(0, 64, STORED_BITS))).cast("long")

    def differing(x: Column, y: Column) -> Column:
        either = x.bitwiseXOR(y)
        for shift in range(1, STORED_BITS):
            either = either.bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), shift))
        return F.bit_count(either.bitwiseAND(ones))

    agree = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, d: n + d) / BINS
    chance = 1 / (1 << STORED_BITS)
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
        .otherwise(F.greatest((agree - chance) / (1 - chance), F.lit(0.0)))
    )


def as_hex(packed: Column) -> Column:
    """A packed fingerprint as text, one digit per bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_next(docs: DataFrame, key: str, values: tuple[str, ...], tie: Column) -> DataFrame:
    """``docs`` with ``next``, the ``values`` of the document with the next
    lower ``key``; after the last comes the first.

    Documents are dealt into buckets of neighbouring keys, each sorted on its
    own, and the first document of a bucket also visits the bucket before it.
    Bucket borders follow the keys' quantiles, so gaps and dense stretches
    don't matter.  Null keys come last; equal keys are ordered by ``tie``.
    """
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    stats = docs.agg(F.count("*").alias("n"), F.percentile_approx(key, shares, 10_000).alias("q"), F.min(key).alias("low"), F.max(key).alias("high")).first()
    bounds = sorted({*(stats["q"] or ()), stats["low"] or 0, stats["high"] or 0})
    bounds = bounds if len(bounds) > 1 else [bounds[0], bounds[0] + 1]
    fine = max(1, min(MAX_BUCKETS // QUANTILES, stats["n"] // (BUCKET_ROWS * (len(bounds) - 1))))

    limits = F.array(*[F.lit(b).cast("long") for b in bounds])
    piece = F.greatest(F.least(F.size(F.filter(limits, lambda b: b <= F.col(key))), F.lit(len(bounds) - 1)), F.lit(1))
    low, high = F.element_at(limits, piece).cast("double"), F.element_at(limits, piece + 1).cast("double")
    bucket = F.coalesce(F.floor((piece + (F.col(key) - low) / (high - low)) * fine), F.lit(-1)).cast("long")

    # bounded by MAX_BUCKETS: one row per bucket
    buckets = docs.select(F.col(key).alias("first key"), bucket.alias("bucket")).groupBy("bucket").agg(F.max("first key").alias("first key"))
    down = Window.orderBy(F.desc("bucket"))
    last = F.min("bucket").over(Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    visits = buckets.select("first key", F.coalesce(F.lag("bucket").over(down), last).alias("visited"))

    here = F.struct(bucket.alias("bucket"), F.lit(False).alias("visitor"))
    there = F.struct(F.col("visited").alias("bucket"), F.lit(True).alias("visitor"))
    placed = (
        docs.join(F.broadcast(visits), F.col(key).eqNullSafe(F.col("first key")), "left")
        .withColumn("place", F.explode(F.when(F.col("visited").isNull(), F.array(here)).otherwise(F.array(here, there))))
    )
    order = Window.partitionBy("place.bucket").orderBy("place.visitor", F.col(key).desc_nulls_last(), tie)
    found = placed.withColumn("next", F.lead(F.struct(*values)).over(order)).where("not place.visitor")
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c != "next"], "next")


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the packed fingerprint of each text."""
    return docs.withColumn("fingerprint", fingerprint(F.col(text)))
