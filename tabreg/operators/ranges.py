"""Price ranges that hold a stated share of true prices.

The model's errors on rows that it didn't learn from say how far prices stray
from predictions.  Cheap and dear listings stray differently, so errors are
looked at apart in bands of neighbouring predictions, and each band's middle
share of errors gives its range.  Nothing is assumed about their distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bands at most, and scored rows that a band needs.
BANDS, BAND_ROWS = 20, 200


@dataclass
class PriceRanges:
    """Upper ends of all bands but the last, and each band's lowest and highest usual error."""

    ends: list[float]
    errors: list[tuple[float, float]]

    def add(self, scored: DataFrame, prediction: str = "prediction") -> DataFrame:
        """``scored`` with ``low`` and ``high`` around the prediction."""
        band = F.lit(1)
        for end in self.ends:
            band = band + (F.col(prediction) > end).cast("int")
        low, high = (F.element_at(F.array(*[F.lit(e[side]) for e in self.errors]), band) for side in (0, 1))
        return scored.withColumn("low", F.col(prediction) + low).withColumn("high", F.col(prediction) + high)


def fit_ranges(scored: DataFrame, share: float = 0.9, label: str = "price", prediction: str = "prediction") -> PriceRanges:
    """Learn ranges for ``share`` of prices from scored rows that the model was
    not fitted on.  Without rows, ranges have no width."""
    rows = scored.select(F.col(prediction).alias("p"), (F.col(label) - F.col(prediction)).alias("error")).where("error is not null")
    bands = max(1, min(BANDS, rows.count() // BAND_ROWS))
    ends = sorted(set(rows.approxQuantile("p", [i / bands for i in range(1, bands)], 0.001))) if bands > 1 else []
    band = sum(((F.col("p") > end).cast("int") for end in ends), F.lit(0))
    tails = [(1 - share) / 2, (1 + share) / 2]
    found = dict(rows.groupBy(band.alias("band")).agg(F.percentile_approx("error", tails, 10_000)).collect())
    # a prediction lies inside its own range
    errors = [(min(0.0, low), max(0.0, high)) for low, high in (found.get(b, (0.0, 0.0)) for b in range(len(ends) + 1))]
    return PriceRanges(ends, errors)
