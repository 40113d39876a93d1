"""Column roles of a regression table."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are the label, the categorical and the numeric features.

    The feature vector holds the category codes in ``categorical`` order,
    then the numeric columns in ``numeric`` order.
    """

    label: str = "price"
    categorical: tuple[str, ...] = ("material", "shape", "brand", "shop")
    numeric: tuple[str, ...] = ("weight",)
    key: str = "id"

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    @property
    def index_cols(self) -> tuple[str, ...]:
        return tuple(f"{c}Index" for c in self.categorical)

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that must be non-null for a row to be usable in a fit."""
        return self.features + (self.label,)


# Slot order of the listing model: four category codes, then weight.
LISTING_SPEC = FeatureSpec()

# The seven columns of a priced listing, in export order.
LISTING_COLUMNS = ("id", "material", "shape", "weight", "brand", "shop", "price")
