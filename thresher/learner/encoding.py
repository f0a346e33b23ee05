"""Encode features as integer codes. Code 0 represents a missing numerical value or a null level.

Low-cardinality categoricals are ordinal-encoded. High-cardinality (*wide*) categoricals, which may have as many levels
as rows, use each level's hash as its code, so their full vocabulary is never collected. Both give the same splits.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.functions.batches import to_feature_columns, to_feature_matrix
from thresher.learner.trees import Codes
from thresher.operators.cells import level_cells, number_counts, ensure_parallelism
from thresher.operators.dictionary import Features
from thresher.operators.prepare import to_categorical_array, to_numerical_array
from thresher.operators.quantiles import exact_edges
from thresher.plans.parallel import run_concurrently
from thresher.sources.storage import materialize

# Display name for categorical code 0 in feature importances and logs.
MISSING_LEVEL = "missing(NA)"
# Column holding the segment index. Each segment has its own codings and models.
SEGMENT_COLUMN = "_segment"

# Quantiles computed per bin. Oversampling keeps the remaining bins fine-grained when one value dominates a feature.
QUANTILES_PER_BIN = 4
# Cardinality above which a categorical is treated as wide.
LISTED_LEVELS = 1000
# Size of a wide level's hash, leaving room to pack it with a leaf index into 63 bits.
HASH_BITS = 51
# Up to this many bin edges, one vectorized comparison per edge is faster than a binary search per value.
MAX_LINEAR_SCAN_EDGES = 64


class FeatureCoding(NamedTuple):
    """Binning for one feature: the upper bin ``edges`` of a numerical feature, or the ``levels`` of a categorical.

    A wide categorical stores only the levels whose names are needed, along with their ``hashes``.
    """

    name: str
    edges: list[float] | None = None
    levels: list[str] | None = None
    hashes: list[int] | None = None

    @property
    def is_categorical(self) -> bool:
        return self.edges is None

    @property
    def is_wide(self) -> bool:
        return self.hashes is not None

    @property
    def code_count(self) -> int:
        """Number of possible codes in the training data, for non-wide features. Unseen levels get the next code."""
        return len(self.levels) + 1 if self.is_categorical else len(self.edges) + 2

    @property
    def code_type(self) -> np.dtype:
        return (
            np.dtype(np.uint64) if self.is_wide else np.min_scalar_type(self.code_count)
        )

    @property
    def any_level(self) -> str | None:
        return [*self.levels, MISSING_LEVEL][0] if self.is_categorical else None

    def level_name(self, code: int) -> str | None:
        if not self.is_categorical:
            return None
        if not code:
            return MISSING_LEVEL
        return self.levels[self.hashes.index(code) if self.is_wide else code - 1]

    def encode(self, values: pa.Array | np.ndarray) -> np.ndarray:
        if self.is_wide:
            codes = values.cast(pa.int64()).fill_null(0).to_numpy()
        elif self.is_categorical:
            vocabulary = pa.array([None, *self.levels], values.type)
            codes = (
                pc.index_in(values, vocabulary).fill_null(self.code_count).to_numpy()
            )
        elif len(self.edges) <= MAX_LINEAR_SCAN_EDGES:
            codes = (~np.isnan(values)).view(np.uint8)
            for edge in self.edges:
                codes += (values > edge).view(np.uint8)
        else:
            codes = np.where(
                np.isnan(values), 0, np.searchsorted(self.edges, values) + 1
            )
        return codes.astype(self.code_type)


class Encoding:
    """The ``codings`` of ``features.names``, fitted independently on each segment of a training table."""

    def __init__(
        self, train: DataFrame, features: Features, segments: int, max_bins: int
    ):
        self._names = features.names
        rows_df = ensure_parallelism(train)
        numerical_df, categorical_df = (
            to_cells(rows_df, features, SEGMENT_COLUMN).withColumn(
                "feature_no", self._number(F.col(SEGMENT_COLUMN), F.col("feature_no"))
            )
            for to_cells in (number_counts, level_cells)
        )

        def compute_bin_edges() -> dict[int, list[float]]:
            return dict(
                exact_edges(numerical_df, QUANTILES_PER_BIN * max_bins, "n").collect()
            )

        def build_vocabularies() -> dict[int, tuple]:
            distinct_df = (
                categorical_df.filter("level IS NOT NULL")
                .select("feature_no", "level")
                .distinct()
            )
            self._levels = materialize(
                distinct_df.withColumn("hash", _level_hash(F.col("level")))
            )
            return self._listed_levels()

        edges, vocabularies = run_concurrently(
            train.sparkSession, [compute_bin_edges, build_vocabularies]
        )

        def build_coding(segment: int, feature_idx: int) -> FeatureCoding:
            name = self._names[feature_idx]
            feature_no = self._number(segment, feature_idx)
            if feature_idx < len(features.numerical):
                return FeatureCoding(
                    name, edges=_downsample_edges(edges.get(feature_no, []), max_bins)
                )
            return FeatureCoding(name, None, *vocabularies.get(feature_no, ([], None)))

        self.codings = [
            [build_coding(segment, i) for i in range(len(self._names))]
            for segment in range(segments)
        ]

    def with_names(
        self, segment: int, coding: FeatureCoding, hashes: Sequence[int]
    ) -> FeatureCoding:
        """Return a copy of a wide coding that also includes the level names for ``hashes``."""
        levels_df = self._levels.filter(
            F.col("feature_no") == self._number(segment, self._names.index(coding.name))
        )
        rows = sorted(
            levels_df.filter(F.col("hash").isin({*coding.hashes, *hashes}))
            .select("hash", "level")
            .collect()
        )
        return coding._replace(
            levels=[row.level for row in rows], hashes=[row.hash for row in rows]
        )

    def _number(self, segment, feature_idx):
        return segment * len(self._names) + feature_idx

    def _listed_levels(self) -> dict[int, tuple]:
        """Collect ``(levels, hashes)`` per feature. Sorting by hash makes ties break identically for wide and non-wide ones."""
        entry = F.struct("hash", "level")
        stats = (
            self._levels.groupBy("feature_no")
            .agg(F.count("*").alias("n"), F.min(entry).alias("first"))
            .collect()
        )
        wide_levels = {
            row.feature_no: ([row.first.level], [row.first.hash])
            for row in stats
            if row.n > LISTED_LEVELS
        }
        low_cardinality = self._levels.filter(
            ~F.col("feature_no").isin(list(wide_levels))
        ).groupBy("feature_no")
        vocabularies = low_cardinality.agg(
            F.sort_array(F.collect_list(entry))["level"]
        ).collect()
        return wide_levels | {
            feature_no: (levels, None) for feature_no, levels in vocabularies
        }


def feature_arrays(df: DataFrame, codings: Sequence[FeatureCoding]) -> list[Column]:
    """Build the ``numbers`` and ``levels`` columns that :func:`encode_arrays` expects, with wide levels hashed."""
    categorical = [coding for coding in codings if coding.is_categorical]
    levels = to_categorical_array(df, [coding.name for coding in categorical])
    if any(coding.is_wide for coding in categorical):
        levels = hash_wide_levels(
            levels, F.lit([coding.is_wide for coding in categorical])
        )
    numbers = to_numerical_array(
        df, [coding.name for coding in codings if not coding.is_categorical]
    )
    return [numbers.alias("numbers"), levels.alias("levels")]


def hash_wide_levels(levels: Column, is_wide: Column) -> Column:
    def hash_if_wide(level: Column, should_hash: Column) -> Column:
        return F.when(
            should_hash & level.isNotNull(), _level_hash(level).cast("string")
        ).otherwise(level)

    return F.zip_with(levels, is_wide, hash_if_wide)


def encode_arrays(
    numbers: pa.ListArray, levels: pa.ListArray, codings: Sequence[FeatureCoding]
) -> Codes:
    """Return one array of codes per coding. ``codings`` must list the numerical features first."""
    columns = [*to_feature_matrix(numbers), *to_feature_columns(levels)]
    return [coding.encode(values) for coding, values in zip(codings, columns)]


def _level_hash(level: Column) -> Column:
    return F.greatest(F.shiftrightunsigned(F.xxhash64(level), 64 - HASH_BITS), F.lit(1))


def _downsample_edges(edges: list[float], bins: int) -> list[float]:
    return (
        edges
        if len(edges) < bins
        else [edges[k * (len(edges) + 1) // bins - 1] for k in range(1, bins)]
    )
