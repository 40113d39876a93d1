"""Document quality: boosted trees over counted statistics of a text.

Statistics such as repeated lines, symbols and capitals are counted for each
document.  Boosted trees learn from labelled documents which of them mark poor
ones.  Where more of something can only make a text worse, the trees are held
to that: no split and no pair of branches may rate a text higher for it.

The trees are flattened into arrays of nodes, so a batch of documents walks
down all trees at once, one array operation per level.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import map_rows

#: Bound on the labelled documents that are learned from, chosen by key hash.
MAX_TRAINING_DOCUMENTS = 12_000
#: Documents with this score or more are good.
THRESHOLD = 0.5

#: What is counted in each text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines", "n_capitals", "n_letters", "n_marks")
#: What the trees see, and how quality may change as each grows: -1 is only
#: downwards, 0 either way.
FEATURES = {
    "words": 0, "word length": 0, "letters per character": 0, "distinct words": 0, "words per line": 0,
    "symbols per word": -1, "marks per word": -1, "capitals per letter": -1, "repeated lines": -1, "repeated words": -1,
}

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
_MARKS = "!?.,;:"


def repeated_words(words: list[str]) -> int:
    """Words inside runs of three that occur twice or more, the first
    occurrence included."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, run, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = times[run] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; null counts as empty."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    capitals = int(((codes >= 65) & (codes <= 90)).sum())
    letters = capitals + int((((codes >= 97) & (codes <= 122)) | (codes >= 0xC0)).sum())
    return (
        len(words), sum(map(len, words)), sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
        len(set(words)), len(lines), capitals, letters, sum(map(text.count, _MARKS)),
    )


def features_of(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` from rows of ``COUNTS``."""
    c = dict(zip(COUNTS, np.maximum(counts.reshape(-1, len(COUNTS)), 0).astype(float).T))
    words, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    return np.column_stack([
        c["n_words"], c["word_chars"] / words, c["n_letters"] / np.maximum(c["word_chars"], 1), c["n_distinct_words"] / words, c["n_words"] / lines,
        c["n_symbols"] / words, c["n_marks"] / words, c["n_capitals"] / np.maximum(c["n_letters"], 1), c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
    ])


@dataclass
class FlatTrees:
    """Boosted trees as arrays over all nodes.  A row whose ``feature`` is at
    most ``threshold`` goes to ``left``; leaves lead to themselves."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        at = np.tile(self.roots, (len(rows), 1))
        each = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[each, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.bias + self.value[at].sum(axis=1))))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, directions: tuple[int, ...], trees: int = 60, depth: int = 3, step: float = 0.2, bins: int = 64, penalty: float = 1.0
) -> FlatTrees:
    """Boosted trees for 0/1 labels with logistic loss.

    ``directions`` holds -1, 0 or 1 for each feature.  A split on a bound feature
    must order its branches that way, and all nodes below stay on their side
    of the middle between them, so the sum of trees keeps the direction too.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) if len(rows) else np.zeros(0) for column in rows.T]
    binned = [np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)]
    nodes: list[list[float]] = []
    margin = np.full(len(rows), bias)

    def best_split(members, slope, curve, low, high):
        """``(gain, feature, bin, left weight, right weight)`` of the best split, if any gains."""
        total, weight = slope[members].sum(), curve[members].sum() + penalty

        def loss(g, h, w):
            return g * w + 0.5 * h * w * w

        best, now = None, loss(total, weight, np.clip(-total / weight, low, high))
        for f, direction in enumerate(directions):
            if not len(cuts[f]):
                continue
            of = binned[f][members]
            g = np.bincount(of, slope[members], len(cuts[f]) + 1).cumsum()[:-1]
            h = np.bincount(of, curve[members], len(cuts[f]) + 1).cumsum()[:-1]
            rest = weight - penalty - h
            a, b = np.clip(-g / (h + penalty), low, high), np.clip((g - total) / (rest + penalty), low, high)
            gain = now - loss(g, h + penalty, a) - loss(total - g, rest + penalty, b)
            gain[(h < 1) | (rest < 1) | (direction * (b - a) < 0)] = 0
            k = int(gain.argmax())
            if gain[k] > (best[0] if best else 1e-6):
                best = gain[k], f, k, a[k], b[k]
        return best

    def grow(members, slope, curve, level, low, high) -> int:
        node = len(nodes)
        nodes.append([0, 0.0, node, node, 0.0])
        split = best_split(members, slope, curve, low, high) if level else None
        if split is None:
            value = step * float(np.clip(-slope[members].sum() / (curve[members].sum() + penalty), low, high))
            nodes[node][4] = value
            margin[members] += value
            return node
        _, f, k, a, b = split
        middle = (a + b) / 2
        below = (max(low, middle) if directions[f] < 0 else low, min(high, middle) if directions[f] > 0 else high)
        above = (max(low, middle) if directions[f] > 0 else low, min(high, middle) if directions[f] < 0 else high)
        first = binned[f][members] <= k
        left = grow(members[first], slope, curve, level - 1, *below)
        right = grow(members[~first], slope, curve, level - 1, *above)
        nodes[node] = [f, float(cuts[f][k]), left, right, 0.0]
        return node

    roots = []
    for _ in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(rows)), chance - labels, chance * (1 - chance), depth, -np.inf, np.inf))
    table = np.array(nodes).reshape(-1, 5).T
    feature, left, right = (table[i].astype(np.int64) for i in (0, 2, 3))
    return FlatTrees(bias, depth, np.array(roots, np.int64), feature, table[1], left, right, table[4])


def fit_quality(labelled: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", max_documents: int = MAX_TRAINING_DOCUMENTS) -> FlatTrees:
    """Learn from rows with a 0/1 ``label`` (1 is good); null labels are left out.

    At most about ``max_documents`` rows are used, those with the lowest key
    hashes.  Only their statistics reach the driver, where the trees are
    fitted.  Without any labelled rows every text scores 0.5.
    """
    labelled = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias(label), text, key)
    rows = labelled.count()
    if rows > max_documents:
        labelled = labelled.where(F.pmod(F.xxhash64(key, F.lit("fit")), F.lit(1 << 30)) < int((1 << 30) * max_documents / rows))

    def make():
        return lambda columns: {"counts": [count_text(t) for t in columns[text]]}

    found = map_rows(labelled, make, reads=(text,), adds="counts array<long>", keeps=(label,)).collect()
    found.sort(key=lambda r: (r["counts"], r[label]))  # the same trees however rows arrive
    counts = np.array([r["counts"] for r in found], float).reshape(-1, len(COUNTS))
    return fit_trees(features_of(counts), np.array([r[label] for r in found]), tuple(FEATURES.values()))


def score_quality(docs: DataFrame, model: FlatTrees, text: str = "text", threshold: float = THRESHOLD, keeps: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` with the ``COUNTS`` of each text, ``score`` (0 to 1, higher is
    better) and ``good`` (``threshold`` or more).

    Null and empty texts count nothing and are scored like any other.  Texts are
    counted whole, whatever their length.  Columns named like an added one are
    replaced; ``keeps`` limits the others.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def run(columns):
            counts = np.array([count_text(t) for t in columns[text]], np.int64).reshape(-1, len(COUNTS))
            scores = sent.value.score(features_of(counts))
            return dict(zip(COUNTS, counts.T.tolist())) | {"score": scores.tolist(), "good": (scores >= threshold).tolist()}

        return run

    return map_rows(docs, make, reads=(text,), adds=", ".join(f"{c} long" for c in COUNTS) + ", score double, good boolean", keeps=keeps)
