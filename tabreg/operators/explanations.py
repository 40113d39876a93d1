"""What each feature adds to or takes from a predicted price.

An effect is a Shapley value: the mean change of the expected prediction when
the feature becomes known, over all orders in which features can become known.
At a split on an unknown feature, the expectation averages both branches by
the training rows that went each way.

A leaf's share in this depends on the row only through one bit per feature:
whether the row takes the leaf's side at all splits on that feature.  So the
effects of every leaf are worked out once for each combination of bits, and
explaining a row is a lookup per leaf.  The tables double with every feature,
which suits models of up to a dozen.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.model import PriceModel
from tabreg.operators.trees import split_rows

#: Rows explained at once; bounds a task's memory.
_ROWS_AT_ONCE = 2048


@dataclass
class LeafEffects:
    """Lookup tables over all leaves of a model.

    ``sides[slot]`` has a row per category code, or per interval between the
    thresholds ``cuts[slot]``, that holds each leaf's bit of that slot.
    ``effects`` holds each leaf's effects by combination of bits.
    """

    base: float
    cuts: list[np.ndarray | None]
    sides: list[np.ndarray]
    effects: np.ndarray


def explainer(tables: LeafEffects) -> Callable[[np.ndarray], np.ndarray]:
    """The function that gives the effects of each row's features, slot by
    slot.  It is built here so that it is shipped to the Python workers by value."""
    cuts_of, sides, effects = tables.cuts, tables.sides, tables.effects

    def explain(features: np.ndarray) -> np.ndarray:
        out = np.empty(features.shape)
        leaves = np.arange(len(effects))
        for start in range(0, len(features), _ROWS_AT_ONCE):
            part = features[start : start + _ROWS_AT_ONCE]
            bits = np.zeros((len(part), len(leaves)), sides[0].dtype)
            for slot, (cuts, side) in enumerate(zip(cuts_of, sides)):
                place = part[:, slot].astype(np.int64) if cuts is None else np.searchsorted(cuts, part[:, slot], "left")
                bits |= side[place]
            out[start : start + len(part)] = effects[leaves, bits].sum(axis=1)
        return out

    return explain


def _leaves(tree: list[dict]) -> list[tuple[float, list[tuple[dict, bool, float]]]]:
    """Each leaf's weighted value and its way there: the splits, the side
    taken, and the share of the split's rows that took it."""
    found, open_nodes = [], [(0, [])]
    while open_nodes:
        at, way = open_nodes.pop()
        node = tree[at]
        if node["left"] < 0:
            found.append((node["prediction"] * node["weight"], way))
            continue
        for child, left in ((node["left"], True), (node["right"], False)):
            open_nodes.append((child, [*way, (node, left, tree[child]["rows"] / node["rows"])]))
    return found


def _effects_by_bits(value: float, shares: dict[int, float], slots: int) -> np.ndarray:
    """The effects of one leaf for each combination of bits.

    ``shares`` holds, for each feature met on the way, the share of rows that
    an unknown value sends on.
    """
    bits = np.arange(1 << slots)
    known = {f: (bits >> f & 1).astype(float) for f in shares}
    out = np.zeros((1 << slots, slots))
    for feature in shares:
        others = [f for f in shares if f != feature]
        for chosen in range(1 << len(others)):
            size = chosen.bit_count()
            part = np.full(1 << slots, factorial(size) * factorial(len(others) - size) / factorial(len(shares)))
            for i, f in enumerate(others):
                part = part * (known[f] if chosen >> i & 1 else shares[f])
            out[:, feature] += value * part * (known[feature] - shares[feature])
    return out


def leaf_effects(spark: SparkSession, model: PriceModel, path: str) -> LeafEffects:
    """The lookup tables of a fitted model, whose trees are written to the new
    folder ``path`` on the way."""
    trees = split_rows(spark, model, path)
    slots = len(model.spec.features)
    leaves = [leaf for tree in trees for leaf in _leaves(tree)]
    cuts: list[np.ndarray | None] = []
    sides = []
    for slot, name in enumerate(model.spec.features):
        on_slot = [(i, split, left) for i, (_, way) in enumerate(leaves) for split, left, _ in way if split["slot"] == slot]
        if name in model.spec.categorical:
            cuts.append(None)
            places = len(model.labels[name]) + 1
        else:
            cuts.append(np.unique([split["goes_left"][0] for _, split, _ in on_slot]))
            places = len(cuts[-1]) + 1
        side = np.ones((places, len(leaves)), bool)
        for i, split, left in on_slot:
            goes_left = np.zeros(places, bool)
            if cuts[-1] is None:
                goes_left[np.asarray(split["goes_left"], np.int64)] = True
            else:
                goes_left[: np.searchsorted(cuts[-1], split["goes_left"][0]) + 1] = True
            side[:, i] &= goes_left == left
        sides.append(side.astype(np.min_scalar_type((1 << slots) - 1)) << slot)

    base, effects = 0.0, np.empty((len(leaves), 1 << slots, slots))
    for i, (value, way) in enumerate(leaves):
        shares: dict[int, float] = {}
        for split, _, share in way:
            shares[split["slot"]] = shares.get(split["slot"], 1.0) * share
        base += value * float(np.prod(list(shares.values())))
        effects[i] = _effects_by_bits(value, shares, slots)
    return LeafEffects(base, cuts, sides, effects)


def explain_prices(model: PriceModel, df: DataFrame, path: str, handle_invalid: str = "keep") -> DataFrame:
    """``df`` with ``base``, ``<feature>_effect`` for every feature, and
    ``prediction``, which is their sum.

    Numeric features must not be null.  ``path`` is a new folder for the
    model's trees.
    """
    tables = leaf_effects(df.sparkSession, model, path)
    explain = explainer(tables)
    names = [f"{f}_effect" for f in model.spec.features]
    inputs = [f"{f}Index" if f in model.spec.categorical else f for f in model.spec.features]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def effects(features: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(explain(features.to_numpy(float)), columns=names)

    scored = model.transform(df, handle_invalid)
    explained = scored.withColumn("effects", effects(F.struct(*[F.col(c).cast("double").alias(c) for c in inputs])))
    return explained.select(*df.columns, F.lit(tables.base).alias("base"), *[F.col("effects")[n].alias(n) for n in names], "prediction")
