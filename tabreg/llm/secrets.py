"""Secret scans: credential patterns and high-entropy strings, natively in Spark.

Three patterns find credentials by their form.  Other candidates are long runs
of hexadecimal, alphanumeric or base64 characters; a window slides over each
and keeps the Shannon entropy of its characters up to date from the counts of
the one character that enters and the one that leaves.  A candidate counts as
a secret if some window is as random as its character class allows, and no
allow-list pattern explains it.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.expressions import substrings, walked

#: kind: (pattern, group whose length counts, least length).  Matches are
#: found first and measured then, so a short one still uses up its text.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Runs of characters that keys and tokens are written in.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy in bits of the best window, by character class.  The most
#: that 20 characters can have is 4.32 bits.
LEAST_ENTROPY = {"hex": 3.0, "alnum": 3.6, "base64": 3.7}
#: Candidates that are no secrets: words and paths without digits, numbers, UUIDs.
ALLOWED = (
    r"^[A-Za-z/_=+-]+$",
    r"^[0-9]+$",
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
)
#: Identifiers are no secrets either: words and numbers between separators,
#: beginning with a lower-case word or a number.  They have the first form and
#: not the second; one pattern for both would repeat a group, and Java keeps a
#: stack frame for every repetition.
IDENTIFIER = (r"^(?:[a-z]+|[0-9]+)(?:$|[/_-][A-Za-z0-9/_-]*[A-Za-z0-9]$)", r"[A-Za-z][0-9]|[0-9][A-Za-z]")
#: Parts of a candidate that are samples: 40-character keys from manuals, and
#: what lies between two separators and holds one of these words.  They say
#: nothing about the rest of the candidate, which may name or hold a real key.
SAMPLES = (
    r"[A-Za-z0-9+/]{30}EXAMPLEKEY|"
    r"[/_=+-]?(?<![A-Za-z0-9])[A-Za-z0-9]*?(?i:example|sample|placeholder|xxxx|0123456789|abcdefgh)[A-Za-z0-9]*+[/_=+-]?"
)

#: Replaces a secret in a redacted text.
PLACEHOLDER = "[secret]"

#: Long strings are taken apart into characters piece by piece.
_PIECE = r"(?s).{1,4096}"

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _others(window: Column, character: Column) -> Column:
    """How many characters of a window differ from one."""
    return F.length(F.replace(window, character, F.lit("")))


def best_window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy in bits of any ``window`` neighbouring
    characters (32 at most); null for shorter strings.

    With n(c) the count of character c, the entropy is log2(window) less the
    mean of n(c) log2 n(c).  When the window moves on, only the counts of two
    characters change.  Each step looks at the window alone, so time grows with
    the length of the string.  Windows that begin with a control character
    don't count: the first ones stand for places before the string.
    """
    sums = [n * log2(n) if n else 0.0 for n in range(window + 1)]
    # what one character more or less of a kind changes in the sum
    change = F.array(*[F.lit(b - a) for a, b in zip([0.0, *sums], sums)])

    def lowest(state: Column) -> Column:
        return F.least(state["lowest"], F.when(state["held"] >= " ", state["sum"]))

    def move(state: Column, character: Column) -> Column:
        held = state["held"]
        rest = F.substring(held, 2, window)
        leaving = window - _others(held, F.substring(held, 1, 1))
        entering = window - _others(rest, character)
        total = state["sum"] - F.get(change, leaving) + F.get(change, entering)
        return F.struct(F.concat(rest, character).alias("held"), total.alias("sum"), lowest(state).alias("lowest"))

    before = "".join(map(chr, range(window)))
    start = F.struct(F.lit(before).alias("held"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("lowest"))
    pieces = F.regexp_extract_all(string, F.lit(_PIECE), F.lit(0))
    return F.aggregate(pieces, start, lambda state, piece: F.aggregate(F.split(piece, ""), state, move), lambda state: log2(window) - lowest(state) / window)


def _is_random(candidate: Column) -> Column:
    """Whether a candidate is random anywhere outside its sample parts."""
    return F.exists(F.split(candidate, SAMPLES, -1), lambda rest: F.coalesce(_is_random_string(rest), F.lit(False)))


def _is_random_string(string: Column) -> Column:
    """Whether no allow-list pattern explains a string and its entropy is high
    for its character class."""
    least = (
        F.when(string.rlike(r"^[0-9A-Fa-f]+$"), LEAST_ENTROPY["hex"])
        .when(string.rlike(r"^[0-9A-Za-z]+$"), LEAST_ENTROPY["alnum"])
        .otherwise(LEAST_ENTROPY["base64"])
    )
    allowed = string.rlike("|".join(ALLOWED)) | (string.rlike(IDENTIFIER[0]) & ~string.rlike(IDENTIFIER[1]))
    return F.when(allowed, False).otherwise(best_window_entropy(string) >= least)


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, accept: Callable[[Column], Column]) -> Column:
    """Spans of the accepted matches of a pattern, from left to right and in
    code points.  The matches lie between the pieces of a split."""
    none = F.array().cast(_SPANS)
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), measured)

    def add(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return end, F.when(accept(part["2"]), F.array(span)).otherwise(none)

    return F.when(text.rlike(pattern), walked(parts, F.lit(0), none, add)).otherwise(none)


def secret_spans(text: Column) -> Column:
    """The secrets of a text: spans ``(start, rank, end, kind)`` in code
    points, ends exclusive, sorted by start and kind.

    Kinds are those of ``PATTERNS`` and ``entropy`` for random strings that no
    pattern covers.  Null and empty texts have no spans.  Texts are scanned
    whole, however long they or their candidates are.
    """
    body = F.coalesce(text, F.lit(""))
    known = [
        _spans(body, kind, rank, pattern, group, lambda m, least=least: F.length(m) >= least)
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
    ]
    random = _spans(body, "entropy", len(PATTERNS), CANDIDATE, 0, _is_random)

    def uncovered(reach: Column, span: Column) -> tuple[Column, Column]:
        # spans of patterns come first among those with one start
        by_pattern = span["rank"] < len(PATTERNS)
        keep = by_pattern | (span["end"] > reach)
        return F.when(by_pattern, F.greatest(reach, span["end"])).otherwise(reach), F.when(keep, F.array(span)).otherwise(F.array().cast(_SPANS))

    return walked(F.sort_array(F.concat(*known, random)), F.lit(0), F.array().cast(_SPANS), uncovered)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, the spans found in each text."""
    return docs.withColumn("secrets", secret_spans(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder.
    Overlapping spans become one; texts without secrets stay as they are."""
    found = docs.withColumn("secrets of text", secret_spans(F.col(text)))
    body, secrets = F.col(text), F.col("secrets of text")
    kept, none = "array<struct<start:int,end:int>>", F.array()

    def gap(at: Column, span: Column) -> tuple[Column, Column]:
        before = F.array(F.struct(at.alias("start"), span["start"].alias("end")))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, before).otherwise(none.cast(kept))

    end = F.length(body)
    last = F.struct(F.array_max(F.transform(secrets, lambda s: s["end"])).alias("start"), end.alias("end"))
    rest = F.concat(walked(secrets, F.lit(0), none.cast(kept), gap), F.array(last))
    clean = F.array_join(substrings(body, rest), PLACEHOLDER)
    columns = [F.when(F.size(secrets) > 0, clean).otherwise(body).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return found.select(*columns)
