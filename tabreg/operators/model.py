"""Gradient-boosted regression trees over encoded listings.

A fitted ``PriceModel`` is a stock ``PipelineModel`` of three stages: one
``PipelineModel`` of per-column ``StringIndexerModel``s, a ``VectorAssembler`` and a
``GBTRegressionModel``.  Vocabularies and trees are fitted on training rows
only.  Scoring is a map-side projection (no shuffle) that runs in the JVM.

Boosting with squared loss: the first tree fits the label with weight 1,
each later tree fits ``2 * (label - F)`` for the prediction ``F`` so far and
is added with weight ``step_size``.  Categories are unordered: at a node
they are sorted by mean target and split as sets.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.operators.assembly import assembler
from tabreg.operators.indexing import fit_indexer, handle_invalid_of, indexer_labels, with_handle_invalid
from tabreg.spec import LISTING_SPEC, FeatureSpec


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of one boosted-tree fit.

    ``max_bins`` is a floor: a fit raises it to the largest category count
    (plus one when unseen values keep an extra code) unless ``strict_bins``
    is asked for.
    """

    max_iter: int = 20
    max_depth: int = 5
    step_size: float = 0.1
    max_bins: int = 32
    seed: int = 0

    @classmethod
    def from_row(cls, row) -> "TreeSettings":
        d = row.asDict()
        return cls(
            max_iter=int(d["max_iter"]),
            max_depth=int(d["max_depth"]),
            step_size=float(d["step_size"]),
            max_bins=int(d["max_bins"]),
            seed=int(d["seed"]),
        )

    def with_(self, **kw) -> "TreeSettings":
        return replace(self, **kw)

    def as_dict(self) -> dict:
        return asdict(self)


# Spark's defaults for a boosted-tree regressor: 20 trees, depth 5, step 0.1, 32 bins.
DEFAULT_SETTINGS = TreeSettings()
# The explicit settings: 10 trees, otherwise the defaults.
EXPLICIT_SETTINGS = TreeSettings(max_iter=10)


class BinsError(ValueError):
    """A categorical column has more levels than the bin limit allows."""


@dataclass
class PriceModel:
    pipeline: PipelineModel
    spec: FeatureSpec

    @property
    def indexer(self) -> PipelineModel:
        return self.pipeline.stages[0]

    @property
    def assembler(self) -> VectorAssembler:
        return self.pipeline.stages[1]

    @property
    def trees(self) -> GBTRegressionModel:
        return self.pipeline.stages[2]

    @property
    def labels(self) -> dict[str, list[str]]:
        if not isinstance(self.indexer, PipelineModel):
            return {}
        return indexer_labels(self.indexer)

    @property
    def bins(self) -> int:
        return int(self.trees.getOrDefault("maxBins"))

    def _stages(self, handle_invalid: str | None):
        indexer = self.indexer
        if not isinstance(indexer, PipelineModel):
            return indexer, self.assembler
        if handle_invalid is not None and handle_invalid != handle_invalid_of(indexer):
            indexer = with_handle_invalid(indexer, handle_invalid)
        return indexer, self.assembler

    def encode(self, df: DataFrame, handle_invalid: str | None = None) -> DataFrame:
        """Append the category code columns only."""
        indexer, _ = self._stages(handle_invalid)
        return indexer.transform(df)

    def features(self, df: DataFrame, handle_invalid: str | None = None) -> DataFrame:
        """Encode and assemble ``df``: appends the code columns and ``features``.

        ``handle_invalid`` overrides what happens to a null or unseen
        category: ``skip`` drops the row, ``keep`` gives it the extra code
        (the column's number of labels), ``error`` raises.
        """
        indexer, asm = self._stages(handle_invalid)
        return asm.transform(indexer.transform(df))

    def transform(self, df: DataFrame, handle_invalid: str | None = None) -> DataFrame:
        """Encode, assemble and score; appends code columns, features and prediction."""
        return self.trees.transform(self.features(df, handle_invalid))

    def predict(self, df: DataFrame, handle_invalid: str | None = None) -> DataFrame:
        """``df``'s own columns plus ``prediction``, one row per scored row."""
        return self.transform(df, handle_invalid).select(*df.columns, "prediction")

    def unseen_count(self):
        """Column counting the categories of a row that got the extra code
        (valid after ``features`` or ``transform`` with ``keep``)."""
        total = F.lit(0)
        for col, labels in self.labels.items():
            total = total + (F.col(f"{col}Index") == float(len(labels))).cast("int")
        return total.cast("int")

    def save(self, path: str) -> str:
        """Write the model to a new folder (an existing one is an error)."""
        self.pipeline.write().save(path)
        return path

    @classmethod
    def load(cls, path: str) -> "PriceModel":
        pipeline = PipelineModel.load(path)
        indexer, asm, trees = pipeline.stages
        if isinstance(indexer, PipelineModel):
            cats = tuple(m.getInputCol() for m in indexer.stages)
            index_cols = {m.getOutputCol() for m in indexer.stages}
        else:
            cats, index_cols = (), set()
        numeric = tuple(c for c in asm.getInputCols() if c not in index_cols)
        spec = FeatureSpec(label=trees.getLabelCol(), categorical=cats, numeric=numeric)
        return cls(pipeline, spec)


#: How many training rows a grouped row stands for.
ROW_COUNT = "rowCount"
#: Encoded rows that are worth a partition of their own in a fit.
ROWS_PER_PARTITION = 500_000
#: Partitions that a fit may have however few its rows are.
FEWEST_PARTITIONS = 12


def spread(df: DataFrame, by: tuple[str, ...] | None = None) -> DataFrame:
    """Deal training rows by the hash of their values (of the columns ``by``, if
    given) into as many partitions as ``spark.sql.shuffle.partitions`` says.

    Tree fits pass over their input several times per level.  The partitions
    follow from that setting and the rows alone, not from the machine's cores
    or the layout of the input files, and so does the fitted model.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *[F.col(f"`{c}`") for c in by or df.columns])


def gathered(encoded: DataFrame, rows: int, fewest: int = FEWEST_PARTITIONS) -> DataFrame:
    """``encoded``, which has so many ``rows``, in fewer partitions where they are few.

    At each level of a tree, every partition sends sums for all nodes and bins,
    so a fit on many small partitions spends its time on adding up those.
    """
    partitions = max(fewest, math.ceil(rows / ROWS_PER_PARTITION))
    if partitions >= int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return encoded
    return encoded.repartition(partitions, *encoded.columns)


def checked_label(spec: FeatureSpec) -> Column:
    """The label as a double; a null one fails the job when it is met."""
    missing = F.raise_error(F.lit(f"null label in {spec.label!r}")).cast("double")
    return F.coalesce(F.col(spec.label).cast("double"), missing).alias(spec.label)


def grouped_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows with equal features as one row: their number and the mean of their labels.

    Squared loss sees no difference.  Rows with equal features meet in every
    leaf, so a split's gain and a leaf's value follow from numbers and means.
    """
    rows = df.select(*spec.features, checked_label(spec))
    return rows.groupBy(*spec.features).agg(F.count(F.lit(1)).cast("double").alias(ROW_COUNT), F.avg(spec.label).alias(spec.label))


def bins_needed(levels: dict[str, int], handle_invalid: str) -> dict[str, int]:
    extra = 1 if handle_invalid == "keep" else 0
    return {c: n + extra for c, n in levels.items()}


def bins_for(indexer: PipelineModel, spec: FeatureSpec, settings: TreeSettings, handle_invalid: str, strict_bins: bool = False) -> int:
    """The bins of a fit: those asked for, or the largest category count."""
    levels = {c: len(v) for c, v in indexer_labels(indexer).items()} if spec.categorical else {}
    needed = bins_needed(levels, handle_invalid)
    short = {c: n for c, n in needed.items() if n > settings.max_bins}
    if strict_bins and short:
        raise BinsError(
            f"max_bins={settings.max_bins} is too small: "
            + ", ".join(f"column {c!r} needs {n} bins" for c, n in short.items())
        )
    return max([settings.max_bins, *needed.values()])


def fit_trees(encoded: DataFrame, spec: FeatureSpec, settings: TreeSettings, bins: int, rows: str | None = ROW_COUNT) -> GBTRegressionModel:
    """Boosted trees on encoded rows, each of which counts as often as ``rows`` says."""
    regressor = GBTRegressor(
        featuresCol="features",
        labelCol=spec.label,
        predictionCol="prediction",
        maxIter=settings.max_iter,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        maxBins=bins,
        seed=settings.seed,
        lossType="squared",
    )
    if rows is not None:
        regressor.setWeightCol(rows)
        if encoded.limit(bins).count() < bins:
            # Trees need as many rows as a column has levels, the extra one included.
            halves = encoded.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1)))).drop("half")
            encoded = halves.withColumn(rows, F.col(rows) / 2)
    return regressor.fit(encoded)


def fit_price_model(
    train: DataFrame,
    spec: FeatureSpec = LISTING_SPEC,
    settings: TreeSettings = DEFAULT_SETTINGS,
    handle_invalid: str = "skip",
    strict_bins: bool = False,
    group: bool = True,
) -> PriceModel:
    """Fit vocabularies, assembler and boosted trees on ``train``.

    ``train`` should hold usable rows (non-null features and label); with
    ``handle_invalid='keep'`` null categories are allowed and train as the
    extra level.  Rows with equal features are fitted as one weighted row, so a
    fit's passes grow with the different listings rather than with all.  The
    trees are the same, but their nodes' ``impurity`` leaves out how labels of
    equal rows differ; ``group=False`` keeps it in.  The encoded rows are
    persisted (memory, then disk) for the fit's passes and released after it.
    """
    count = ROW_COUNT if group else None
    if group:
        rows = spread(grouped_rows(train, spec), spec.features)
    else:
        rows = spread(train.select(*dict.fromkeys(spec.features + (spec.label,))))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    encoded = None
    try:
        if spec.categorical:
            indexer = fit_indexer(rows, spec.categorical, handle_invalid=handle_invalid, rows=count)
        else:
            # No categorical columns: an identity stage keeps the pipeline shape.
            indexer = SQLTransformer(statement="SELECT * FROM __THIS__")
        bins = bins_for(indexer, spec, settings, handle_invalid, strict_bins)
        asm = assembler(spec)
        encoded = asm.transform(indexer.transform(rows)).select("features", spec.label, *([count] if group else []))
        encoded = gathered(encoded, rows.count()).persist(StorageLevel.MEMORY_AND_DISK)
        trees = fit_trees(encoded, spec, settings, bins, count)
    finally:
        if encoded is not None:
            encoded.unpersist()
        rows.unpersist()
    if group:
        # rows to be scored have no such column
        trees.clear(trees.weightCol)
    return PriceModel(PipelineModel(stages=[indexer, asm, trees]), spec)
