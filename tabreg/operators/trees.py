"""The fitted tree ensemble as rows.

The ensemble is written in Spark's own model format and its node table is
read back as a DataFrame, so exporting never walks trees on the driver.
Category sets are translated from codes to the vocabulary's labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.operators.model import PriceModel


#: Stands for the extra level that null and unseen values share.
OTHER_LEVEL = "(null or unseen)"


def _level_names(spark: SparkSession, model: PriceModel) -> DataFrame:
    """``slot, code, label`` of every level, the extra one included."""
    rows = [
        (slot, code, label)
        for slot, column in enumerate(model.spec.categorical)
        for code, label in enumerate([*model.labels[column], OTHER_LEVEL])
    ]
    return spark.createDataFrame(rows, "slot INT, code INT, label STRING")


def _left_categories(spark: SparkSession, model: PriceModel, nodes: DataFrame) -> DataFrame:
    """``tree, node, categories``: the labels that go left at each categorical split."""
    split = F.col("nodeData.split")
    codes = nodes.where((F.col("nodeData.leftChild") >= 0) & (split["numCategories"] >= 0)).select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        split["featureIndex"].alias("slot"),
        F.explode(split["leftCategoriesOrThreshold"].cast("array<int>")).alias("code"),
    )
    named = codes.join(_level_names(spark, model), ["slot", "code"]).groupBy("tree", "node")
    # a node lists each level of its column once at most
    return named.agg(F.array_sort(F.collect_list(F.struct("code", "label")))["label"].alias("categories"))


def tree_table(spark: SparkSession, model: PriceModel, path: str) -> DataFrame:
    """One row per node of every tree.

    Columns: tree, tree_weight, node, is_leaf, left_child, right_child,
    feature_index, feature, threshold (numeric splits: values at most it go
    left), categories (categorical splits: labels that go left, with
    ``OTHER_LEVEL`` for null and unseen values), prediction, gain, impurity and
    rows (training rows reaching the node).
    """
    model.trees.write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    weights = spark.read.parquet(f"{path}/treesMetadata").select(
        F.col("_1").alias("tree"), F.col("_3").alias("tree_weight")
    )
    names = F.array(*[F.lit(n) for n in model.spec.features])
    n = F.col("nodeData")
    split = n["split"]
    is_leaf = n["leftChild"] < 0
    slot = split["featureIndex"]
    categorical = split["numCategories"] >= 0
    out = nodes.select(
        F.col("treeID").alias("tree"),
        n["id"].alias("node"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, n["leftChild"]).alias("left_child"),
        F.when(~is_leaf, n["rightChild"]).alias("right_child"),
        F.when(~is_leaf, slot).alias("feature_index"),
        F.when(~is_leaf, F.element_at(names, slot + 1)).alias("feature"),
        F.when(~is_leaf & ~categorical, F.element_at(split["leftCategoriesOrThreshold"], 1)).alias("threshold"),
        n["prediction"].alias("prediction"),
        F.when(~is_leaf, n["gain"]).alias("gain"),
        n["impurity"].alias("impurity"),
        n["impurityStats"][0].cast("long").alias("rows"),
    )
    out = out.join(_left_categories(spark, model, nodes), ["tree", "node"], "left")
    # One row per tree: at most max_iter rows.
    return out.join(F.broadcast(weights), "tree").select(
        "tree", "tree_weight", "node", "is_leaf", "left_child", "right_child", "feature_index", "feature",
        "threshold", "categories", "prediction", "gain", "impurity", "rows",
    )


def split_rows(spark: SparkSession, model: PriceModel, path: str) -> list[list[dict]]:
    """Each tree's nodes in order, with categories as codes: ``weight`` of the
    tree, ``left``, ``right``, ``slot``, ``levels`` (-1 for numeric splits),
    ``goes_left`` (codes, or one threshold), ``prediction`` and ``rows``.

    A model has few trees of bounded depth, so they fit on the driver.
    """
    model.trees.write().save(path)
    weights = dict(spark.read.parquet(f"{path}/treesMetadata").select("_1", "_3").collect())
    n = F.col("nodeData")
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", n["id"].alias("node"), n["leftChild"].alias("left"), n["rightChild"].alias("right"), n["split"]["featureIndex"].alias("slot"),
        n["split"]["numCategories"].alias("levels"), n["split"]["leftCategoriesOrThreshold"].alias("goes_left"), n["prediction"].alias("prediction"),
        n["impurityStats"][0].cast("long").alias("rows"),
    )
    trees: dict[int, list[dict]] = {}
    for row in nodes.orderBy("treeID", "node").collect():
        trees.setdefault(row["treeID"], []).append(row.asDict() | {"weight": weights[row["treeID"]]})
    return list(trees.values())


def gain_importances(spark: SparkSession, nodes: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """``slot, feature, importance`` from the rows of ``tree_table``.

    A tree's importance of a feature is the share of its splits' gain times
    training rows; the trees' shares are added and normalized to sum 1.
    """
    per_tree = nodes.where("not is_leaf").groupBy("tree", F.col("feature_index").alias("slot")).agg(F.sum(F.col("gain") * F.col("rows")).alias("g"))
    # A tree has one row per feature at most, and a model few trees.
    share = F.col("g") / F.sum("g").over(Window.partitionBy("tree"))
    per_slot = per_tree.withColumn("share", share).groupBy("slot").agg(F.sum("share").alias("share"))
    slots = spark.createDataFrame(list(enumerate(features)), "slot INT, feature STRING")
    total = F.sum(F.coalesce("share", F.lit(0.0))).over(Window.partitionBy())
    return slots.join(per_slot, "slot", "left").select(
        "slot", "feature", F.coalesce(F.try_divide(F.coalesce("share", F.lit(0.0)), total), F.lit(0.0)).alias("importance")
    )
