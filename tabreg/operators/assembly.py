"""Feature vectors: category codes in list order, then numeric columns."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from tabreg.spec import LISTING_SPEC, FeatureSpec


def assembler(spec: FeatureSpec = LISTING_SPEC, output: str = "features") -> VectorAssembler:
    """A ``VectorAssembler`` over the code columns and numeric columns.

    A null or NaN input raises.  The nominal metadata of the code columns is
    kept, so trees split categories as sets rather than as ordered numbers.
    """
    return VectorAssembler(
        inputCols=list(spec.index_cols) + list(spec.numeric), outputCol=output, handleInvalid="error"
    )


def assemble_features(df: DataFrame, spec: FeatureSpec = LISTING_SPEC) -> DataFrame:
    """Append ``features`` to a table that already has the code columns."""
    return assembler(spec).transform(df)


def features_array(col: str = "features") -> Column:
    """A vector column as ARRAY<DOUBLE> (dense, for comparison and export)."""
    return vector_to_array(col, "float64")


def fit_feature_pipeline(
    train: DataFrame, spec: FeatureSpec = LISTING_SPEC, handle_invalid: str = "error"
) -> PipelineModel:
    """Fit the encoders on ``train`` and chain them with the assembler, as one
    reusable transform (codes, then ``features``).  The regressor is added
    as a last stage by the model fit."""
    from tabreg.operators.indexing import fit_indexer

    indexer = fit_indexer(train, spec.categorical, handle_invalid)
    return PipelineModel(stages=[indexer, assembler(spec)])
