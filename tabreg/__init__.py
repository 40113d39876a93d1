"""tabreg: price regression on tabular listings with Spark.

The library encodes categorical columns by frequency, assembles feature
vectors, makes reproducible keyed splits and folds, fits gradient-boosted
regression trees with ``pyspark.ml``, scores new rows in batch or as a
stream, reports regression metrics and tunes hyperparameters by
cross-validated grid search.  Every result is a DataFrame; rows stay on
the executors and only vocabularies, trees and metric values reach the
driver.
"""

from tabreg.spec import FeatureSpec, LISTING_SPEC

__all__ = ["FeatureSpec", "LISTING_SPEC"]
