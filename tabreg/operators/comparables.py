"""The most similar priced listings for each new one.

Listings compare if all their categories are equal; the nearest weights
win.  Pairs within a category group are never formed: each weight of a
group keeps its few best offers, each of these rows collects those of the
next few weights on either side, and a new listing looks up the row at or
beside its weight.  Work thus grows with the distinct weights of a group, not
with its listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.spec import LISTING_SPEC, FeatureSpec


def _offers_by_weight(priced: DataFrame, groups: list[str], weight: str, price: str, k: int) -> DataFrame:
    """Per group and weight, the ``k`` latest offers, and those of the next
    ``k`` weights below and above."""
    latest = Window.partitionBy(*groups, weight).orderBy(F.desc("listed_at"), "id")
    offer = F.struct(F.col(weight).alias("weight"), F.col("id").alias("priced_id"), F.col(price).alias("price"), "listed_at")
    offers = (
        priced.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= k)
        .groupBy(*groups, weight).agg(F.collect_list(offer).alias("offers"))
    )
    by_weight = Window.partitionBy(*groups).orderBy(weight)
    below = F.flatten(F.collect_list("offers").over(by_weight.rowsBetween(1 - k, 0)))
    above = F.flatten(F.collect_list("offers").over(by_weight.rowsBetween(0, k - 1)))
    return offers.select(*groups, weight, below.alias("below"), above.alias("above"))


def comparable_listings(new: DataFrame, priced: DataFrame, k: int = 5, spec: FeatureSpec = LISTING_SPEC) -> DataFrame:
    """Up to ``k`` rows per new listing: ``id, rank, priced_id, weight_diff,
    price, listed_at``.

    Ranked by weight difference, then latest listing, then lowest id.  Both
    inputs have one row per ``id``.  Rows with a null category or weight, and
    priced rows without a price, compare with nothing.
    """
    groups, weight = list(spec.categorical), spec.numeric[0]
    new = new.dropna(subset=[*groups, weight]).select("id", *groups, weight)
    offers = _offers_by_weight(priced.dropna(subset=[*groups, weight, spec.label]), groups, weight, spec.label, k)

    asked = new.select(*groups, weight).distinct().withColumn("asked", F.lit(True))
    both = asked.unionByName(offers.withColumn("asked", F.lit(False)), allowMissingColumns=True)
    # offers of the same weight come before the question in both directions
    up = Window.partitionBy(*groups).orderBy(weight, "asked").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*groups).orderBy(F.desc(weight), "asked").rowsBetween(Window.unboundedPreceding, 0)

    def ranked(offer: Column) -> Column:
        return F.struct(
            F.abs(offer["weight"] - F.col(weight)).alias("weight_diff"),
            (-F.unix_micros(offer["listed_at"])).alias("age"),
            offer["priced_id"].alias("priced_id"),
            offer["price"].alias("price"),
            offer["listed_at"].alias("listed_at"),
        )

    near = F.array_union(F.coalesce("under", F.array()), F.coalesce("over", F.array()))
    answers = (
        both.withColumn("under", F.last("below", ignorenulls=True).over(up))
        .withColumn("over", F.last("above", ignorenulls=True).over(down))
        .where("asked")
        .select(*groups, weight, F.slice(F.array_sort(F.transform(near, ranked)), 1, k).alias("nearest"))
    )
    found = new.join(answers, [*groups, weight]).select("id", F.posexplode("nearest").alias("place", "offer"))
    return found.select("id", (F.col("place") + 1).alias("rank"), "offer.priced_id", "offer.weight_diff", "offer.price", "offer.listed_at")
