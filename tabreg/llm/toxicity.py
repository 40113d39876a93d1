"""Toxicity: a factorization machine over hashed terms.

A text's terms are its words and the beginnings of its words, hashed.  The
terms that tell toxic from other documents best are chosen by their counts in
both; over their presence a factorization machine learns a weight for each
term and, through small vectors, for each pair of terms, so that a term can
count for more beside another than alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.decontamination import words_of
from tabreg.llm.rows import map_rows, written

#: Bound on the labelled documents that are learned from, chosen by key hash.
MAX_TRAINING_DOCUMENTS = 12_000
#: Hashed terms chosen for the model.
MODEL_TERMS = 256
TERM_BITS = 20
#: Lengths in bytes of the word beginnings that are terms.
PREFIXES = (4, 5, 6)
#: Scores from here on count as toxic.
THRESHOLD = 0.3
#: Words whose terms a worker remembers.
REMEMBERED_WORDS = 500_000


def terms_of_word(word: bytes) -> set[int]:
    """Hashes of a word and of its beginnings."""
    parts = {word + b"$", *(word[:n] for n in PREFIXES if len(word) >= n)}
    return {crc32(p) & ((1 << TERM_BITS) - 1) for p in parts}


@dataclass
class TermModel:
    """Chosen terms (hash to place) with the machine's bias, weights and pair vectors."""

    places: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, places: list[int]) -> float:
        """Probability of the label for a text with the terms at ``places``."""
        v = self.vectors[places]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        margin = self.bias + float(self.weights[places].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


class TermFinder:
    """The chosen terms present in a text."""

    def __init__(self, places: dict[int, int]):
        self.places = places
        self.known: dict[bytes, tuple[int, ...]] = {}

    def _look_up(self, word: bytes) -> tuple[int, ...]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = found = tuple(self.places[t] for t in terms_of_word(word) if t in self.places)
        return found

    def find(self, text: str | None) -> list[int]:
        known, found = self.known.get, set()
        for word in set(words_of(text)):
            places = known(word)
            if places is None:
                places = self._look_up(word)
            if places:
                found.update(places)
        return sorted(found)


def _present_terms(text: str | None) -> list[int]:
    return sorted(set().union(*map(terms_of_word, set(words_of(text)))))


def choose_terms(labelled: DataFrame, label: str, text: str, terms: int = MODEL_TERMS) -> list[int]:
    """The hashed terms whose presence depends most on the label (G-test)."""

    def make():
        return lambda columns: {"terms": [_present_terms(t) for t in columns[text]]}

    totals = labelled.agg(F.count("*"), F.sum(label)).first()
    if not totals[1] or totals[0] == totals[1]:
        return []
    counts = (
        map_rows(labelled, make, reads=(text,), adds="terms array<int>", keeps=(label,))
        .select(F.explode("terms").alias("term"), label)
        .groupBy("term")
        .agg(F.sum(label).cast("double").alias("pos"), F.sum(1 - F.col(label)).cast("double").alias("neg"))
    )
    pos, neg = float(totals[1]), float(totals[0] - totals[1])

    def part(seen, of, rate):
        return F.when(seen > 0, seen * F.log(seen / (F.lit(of) * rate))).otherwise(0.0)

    rate = (F.col("pos") + F.col("neg")) / (pos + neg)
    gain = sum(
        part(seen, of, share)
        for of, column in ((pos, "pos"), (neg, "neg"))
        for seen, share in ((F.col(column), rate), (F.lit(of) - F.col(column), 1 - rate))
    )
    return [r[0] for r in counts.where("pos + neg >= 3").orderBy(gain.desc(), "term").limit(terms).select("term").collect()]


def fit_toxicity(labelled: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", max_documents: int = MAX_TRAINING_DOCUMENTS) -> TermModel:
    """Learn from rows with a 0/1 ``label``; null labels are left out.

    At most about ``max_documents`` rows are used, those with the lowest key
    hashes.  With no rows of one of the labels the model returns the other
    label's smoothed share for every text, which is low without any rows.
    """
    labelled = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias(label), text, key)
    rows = labelled.count()
    if rows > max_documents:
        labelled = labelled.where(F.pmod(F.xxhash64(key, F.lit("fit")), F.lit(1 << 30)) < int((1 << 30) * max_documents / rows))
    labelled = written(labelled, "toxicity-rows")
    chosen = choose_terms(labelled, label, text)
    places = {t: i for i, t in enumerate(chosen)}
    if not places:
        share = labelled.agg((F.coalesce(F.sum(label), F.lit(0)) + 0.1) / (F.count("*") + 1)).first()[0]
        return TermModel({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, 1)))

    def make():
        finder = TermFinder(places)

        def features(columns):
            rows = np.zeros((len(columns[text]), len(places)))
            for row, t in zip(rows, columns[text]):
                row[finder.find(t)] = 1
            return {"x": rows.tolist()}

        return features

    rows = map_rows(labelled, make, reads=(text,), adds="x array<double>", keeps=(label,))
    rows = written(rows.coalesce(4), "toxicity-terms").select(F.col(label).alias("label"), array_to_vector("x").alias("features")).persist()
    machine = FMClassifier(factorSize=4, maxIter=60, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=1).fit(rows)
    rows.unpersist()
    return TermModel(places, machine.intercept, machine.linear.toArray(), machine.factors.toArray())


def score_toxicity(docs: DataFrame, model: TermModel, text: str = "text", threshold: float = THRESHOLD, keeps: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Texts without any chosen term, null and empty ones among them, get the
    model's base score.  ``keeps`` limits the columns that the result carries.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model, finder = sent.value, TermFinder(sent.value.places)

        def run(columns):
            scores = [model.score(finder.find(t)) for t in columns[text]]
            return {"score": scores, "predicted": [int(s >= threshold) for s in scores]}

        return run

    return map_rows(docs, make, reads=(text,), adds="score double, predicted int", keeps=keeps)
