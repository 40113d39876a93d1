"""Balanced sharding on a consistent-hash ring with bounded loads.

Rows and the shards' virtual nodes hash to points of a ring; a row belongs to
the next virtual node clockwise.  A shard takes no more than its even share of
rows: those that a full shard can't take continue clockwise to the next node
with room, so most rows stay where the ring puts them and row counts differ by
one at most.

Only counts per virtual node are walked in order.  A row's own place follows
from its rank among the rows of its node, found from counts per ring cell and
a ranking inside the cell, so no step sees a whole shard.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.rows import written

VIRTUAL_NODES = 64
#: The ring has 2^16 points; each is split into cells of about so many rows.
RING_BITS, CELL_ROWS = 16, 50_000
#: Copies of one row that one task writes out.
COPIES_AT_ONCE = 10_000


def ring_nodes(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """``(point, shard)`` of every virtual node in clockwise order; of nodes on
    one point, the lowest shard keeps it."""
    nodes = (
        spark.range(shards * virtual_nodes)
        .select(
            F.shiftrightunsigned(F.xxhash64(F.lit("node"), "id"), 64 - RING_BITS).alias("point"),
            F.pmod("id", F.lit(shards)).alias("shard"),
        )
        .groupBy("point").agg(F.min("shard").alias("shard"))
    )
    return sorted((r["point"], r["shard"]) for r in nodes.collect())


def deal(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each virtual node go to which shard.

    ``counts`` are the rows of the nodes in clockwise order, ``owners`` their
    shards.  Returns ``(node, first, end, shard, slot)``: rows ranked ``first``
    to ``end`` of a node get slots of ``shard`` from ``slot`` on.  A node's own
    rows come first, those that full shards passed on take what is left.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    runs, passed = [], []

    def take(node, first, end, shard):
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            runs.append((node, first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken

    for node, count in enumerate(counts):
        first = take(node, 0, count, owners[node])
        if first < count:
            passed.append((node, first, count))
    for node, first, end in passed:
        at = node
        while first < end:
            at = (at + 1) % len(owners)
            first = take(node, first, end, owners[at])
    return runs


def assign_shards(rows: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES, key: tuple[str, ...] | None = None) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in
    the shard, gapless from 0.

    Shards hold equally many rows, give or take one.  The columns in ``key``
    are hashed (all, unless given), so a row stays where it is when others
    change.  Leave long texts out; columns named ``shard`` or ``slot`` are replaced.  Equal rows
    are counted once and written out again at the end, each with a slot of
    its own.  Nulls are values like any other.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    nodes = ring_nodes(spark, shards, virtual_nodes)

    total = rows.count()
    split = max(0, math.ceil(math.log2(max(1, total / (CELL_ROWS << RING_BITS)))))
    place = F.xxhash64(F.lit("row"), *[F.col(f"`{c}`") for c in key or rows.columns])
    distinct = written(
        rows.groupBy(*columns).agg(F.count("*").alias("row copies"))
        .withColumn("ring place", place)
        .withColumn("ring cell", F.shiftrightunsigned("ring place", 64 - RING_BITS - split)),
        "ring",
    )

    # each point's next node clockwise; past the last one comes the first
    ring = Window.orderBy(F.desc("point")).rowsBetween(Window.unboundedPreceding, 0)
    order = {point: i for i, (point, _) in enumerate(nodes)}
    known = spark.createDataFrame(list(order.items()), "point long, own int")
    points = (
        spark.range(1 << RING_BITS).withColumnRenamed("id", "point").join(F.broadcast(known), "point", "left")
        .select("point", F.coalesce(F.last("own", ignorenulls=True).over(ring), F.lit(0)).alias("node"))
    )

    # a row's rank in its node: the rows of earlier cells, then the earlier rows of its cell
    before = (Window.unboundedPreceding, -1)
    cells = (
        distinct.groupBy("ring cell").agg(F.sum("row copies").alias("cell rows"))
        .join(points, F.shiftrightunsigned("ring cell", split) == F.col("point"))
    )
    counts = {r["node"]: r["n"] for r in cells.groupBy("node").agg(F.sum("cell rows").alias("n")).collect()}
    runs = spark.createDataFrame(
        deal([counts.get(i, 0) for i in range(len(nodes))], [shard for _, shard in nodes], shards),
        "node int, `run first` long, `run end` long, shard int, `run slot` long",
    )
    earlier_cells = F.sum("cell rows").over(Window.partitionBy("node").orderBy("ring cell").rowsBetween(*before))
    earlier_rows = F.sum("row copies").over(Window.partitionBy("ring cell").orderBy("ring place", *columns).rowsBetween(*before))
    ranked = (
        distinct.withColumn("in cell", F.coalesce(earlier_rows, F.lit(0)))
        .join(cells.select("ring cell", "node", F.coalesce(earlier_cells, F.lit(0)).alias("in node")), "ring cell")
        .withColumn("first", F.col("in node") + F.col("in cell"))
        .withColumn("end", F.col("first") + F.col("row copies"))
    )
    start, end = F.greatest("first", "run first"), F.least("end", "run end")
    placed = (
        # one row per virtual node and overflow: bounded by the ring
        ranked.join(F.broadcast(runs), "node").where((F.col("first") < F.col("run end")) & (F.col("end") > F.col("run first")))
        .select(*columns, "shard", (F.col("run slot") + start - F.col("run first")).alias("slot from"), (end - start).alias("n"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
        .repartition("shard", F.col("slot from") + F.col("block"))
    )
    copies = F.sequence("block", F.least(F.col("block") + COPIES_AT_ONCE, "n") - 1)
    return placed.withColumn("copy", F.explode(copies)).select(*columns, "shard", (F.col("slot from") + F.col("copy")).alias("slot"))
