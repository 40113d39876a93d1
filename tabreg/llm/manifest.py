"""Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are the leaves of one tree per group; every ``FANOUT`` neighbouring nodes
hash to their parent until one is left.  The groups' last nodes are joined by
a tree of the same kind, whose last node is the root.

Proofs are found by pointer jumping.  At first each node knows its siblings
and points to its parent; then every node takes over the pointer and the
siblings of the node that it points to, so the distance doubles each time and
all nodes reach the root after a few self-joins.  Nothing points to the
leaves, so they join once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import written
from tabreg.operators.ranking import number_rows

FANOUT = 8

#: Name of the tree over the groups' trees; a group's tree is named by
#: ``_tree_name``, which never gives this one.
_TOP = "top"
_NO_PROOF = "array<struct<left:string,right:string>>"


def digest_of(*parts: Column) -> Column:
    """SHA-256 of the texts ``parts`` in a row, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*values: Column) -> Column:
    """The hash of a row.  Each value counts with its length in bytes, so
    values can't run into each other; nulls differ from empty texts."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest_of(*map(framed, values))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, siblings: digest_of(siblings["left"], node, siblings["right"]))


def _tree_name(group: Column) -> Column:
    """A name that sorts like the group, null first, and is never null."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def _siblings(of: Column, place: Column) -> Column:
    """The hashes left and right of the child at ``place`` (from 0)."""
    hashes = F.transform(of, lambda c: c["hash"])
    left = F.array_join(F.slice(hashes, F.lit(1), place), "")
    right = F.array_join(F.slice(hashes, place + 2, F.lit(FANOUT)), "")
    return F.struct(left.alias("left"), right.alias("right"))


def _runs(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """The parents of ``nodes``, each with its children in order.

    ``nodes`` have ``tree``, ``place`` (from 0), ``width`` (nodes beside each
    other in that tree) and ``hash``.  A tree of one node isn't hashed again.
    """
    child = F.struct("place", "hash", *carried)
    width = F.ceil(F.col("width") / FANOUT).cast("long").alias("width")
    runs = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).cast("long").alias("place"), (F.col("width") == 1).alias("single"), width)
    # a run has FANOUT children at most
    runs = runs.agg(F.sort_array(F.collect_list(child)).alias("children"))
    hashes = F.transform("children", lambda c: c["hash"])
    joined = F.when(F.col("single"), F.element_at(hashes, 1)).otherwise(digest_of(F.array_join(hashes, "")))
    return runs.withColumn("hash", joined).withColumn("node", F.struct("tree", F.lit(level).alias("level"), F.col("place")))


def _grow(runs: DataFrame, level: int) -> list[DataFrame]:
    """``runs`` and all levels above it, up to the last node of every tree."""
    levels = [runs]
    while levels[-1].agg(F.max("width")).first()[0] > 1:
        level += 1
        levels.append(written(_runs(levels[-1].where("width > 1"), level, "node"), "manifest-level"))
    return levels


def _pointers(levels: list[DataFrame]) -> DataFrame:
    """Every node below the given parents with its parent and siblings."""
    below = [runs.where("not single").select("node", "children", F.posexplode("children").alias("at", "child")) for runs in levels]
    return reduce(DataFrame.union, below).select(
        F.col("child.node").alias("node"), F.col("node").alias("above"), F.array(_siblings(F.col("children"), F.col("at"))).alias("proof")
    )


def build_manifest(rows: DataFrame, group: str, order: tuple[str, ...], leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` names the column that holds each row's hash.  Leaves of a group
    follow ``order``; groups follow their text in bytes, null first.  ``proof``
    lists the siblings on the way to the root, one pair ``(left, right)`` of
    joined hashes per level; ``folded`` checks it.  A row alone in its group
    is its group's subroot, and a subroot alone is the root.

    Rows that are equal in ``order`` are ordered by their hash.  An empty table
    has an empty result.  Columns named like an added one are replaced.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = written(
        rows.select(
            _tree_name(F.col(f"`{group}`")).alias("tree"), F.col(f"`{leaf}`").alias("hash"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
        ),
        "manifest-leaves",
    )
    keys = [f"order {i}" for i in range(len(order))]
    leaves = leaves.select("*", *[F.col("row")[c].alias(k) for c, k in zip(order, keys)])
    leaves = number_rows(leaves, ("tree",), (*map(F.col, keys), F.col("hash")), "place", "width").drop(*keys)
    first = written(_runs(leaves, 1, "row"), "manifest-leaf-runs")
    if first.isEmpty():
        return rows.select(*[F.col(f"`{c}`") for c in kept], F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(_NO_PROOF).alias("proof"))

    groups = _grow(first, 1)
    subroots = reduce(DataFrame.union, [g.where("width = 1").select("tree", "hash", "node") for g in groups])
    ranked = number_rows(subroots, (), (F.col("tree"),), "place", "width").withColumn("tree", F.lit(_TOP))
    top = _grow(written(_runs(ranked, len(groups) + 1, "node"), "manifest-level"), len(groups) + 1)
    root = top[-1].select("hash").first()[0]

    # the root itself, or the only subroot that stands for it, points nowhere
    ends = top[-1].select(F.when(F.col("single"), F.col("children")[0]["node"]).otherwise(F.col("node")).alias("node"))
    paths = _pointers([*groups[1:], *top]).union(ends.select("node", F.lit(None).alias("above"), F.array().cast(_NO_PROOF).alias("proof")))
    paths = written(paths.join(subroots.select("node", F.col("hash").alias("subroot")), "node", "left"), "manifest-paths")
    distance = 1
    while distance < len(groups) + len(top):
        # only nodes this far above a leaf run, and the root, are pointed to
        passed = paths.where((F.col("node.level") > distance) | F.col("above").isNull()).select(
            F.col("node").alias("above"), F.col("above").alias("next"), F.col("proof").alias("more"), F.col("subroot").alias("later")
        )
        paths = written(
            paths.join(passed, "above", "left").select(
                "node",
                F.col("next").alias("above"),
                F.concat("proof", F.coalesce("more", F.array().cast(_NO_PROOF))).alias("proof"),
                F.coalesce("subroot", "later").alias("subroot"),
            ),
            "manifest-paths",
        )
        distance *= 2

    found = first.select("node", "single", "children").join(paths.select("node", "proof", "subroot"), "node")
    found = found.select("*", F.posexplode("children").alias("at", "child"))
    own = F.when(F.col("single"), F.array().cast(_NO_PROOF)).otherwise(F.array(_siblings(F.col("children"), F.col("at"))))
    return found.select(F.col("child.row").alias("row"), "subroot", F.lit(root).alias("root"), F.concat(own, F.col("proof")).alias("proof")).select(
        *[F.col("row")[c].alias(c) for c in kept], "subroot", "root", "proof"
    )
