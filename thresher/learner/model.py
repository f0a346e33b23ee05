"""Fitted gradient-boosted model: feature importances, scoring and persistence."""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.learner.blocks import EncodedTable, deserialize_blocks
from thresher.learner.encoding import FeatureCoding, encode_arrays, feature_arrays
from thresher.learner.trees import Forest
from thresher.sources.storage import StoredPath


class Importance(NamedTuple):
    """Total split gain of a numerical feature (``level`` is None) or of one level of a categorical feature."""

    feature: str
    level: str | None
    gain: float

    @property
    def variable(self) -> str:
        return self.feature if self.level is None else f"{self.feature}.{self.level}"


class BoostedModel(NamedTuple):
    """A fitted tree ensemble. ``segment`` identifies the rows of an encoded table that the model applies to."""

    codings: list[FeatureCoding]
    trees: Forest
    segment: int = 0

    @property
    def features(self) -> list[str]:
        return [coding.name for coding in self.codings]

    def importances(self) -> list[Importance]:
        """Return the variables with positive gain, sorted by descending gain and then by name."""
        gains: Counter = Counter()
        for feature, low, gain in zip(
            self.trees.feature.flat, self.trees.low.flat, self.trees.gain.flat
        ):
            gains[
                self.codings[feature].name, self.codings[feature].level_name(low)
            ] += float(gain)
        used = [
            Importance(*variable, gain) for variable, gain in gains.items() if gain > 0
        ]
        return sorted(used, key=lambda entry: (-entry.gain, entry.variable))

    def feature_gains(self) -> dict[str, float]:
        """Return each feature's gain summed over its levels, or 0 for unused features."""
        gains = dict.fromkeys(self.features, 0.0)
        for entry in self.importances():
            gains[entry.feature] += entry.gain
        return gains

    def feature_shares(self) -> dict[str, float]:
        """Return :meth:`feature_gains` as fractions of the total gain."""
        gains = self.feature_gains()
        total = sum(gains.values()) or 1.0
        return {name: gain / total for name, gain in gains.items()}

    def log_odds(self, df: DataFrame) -> Column:
        """Return the predicted log-odds of the positive class for a batch or streaming ``df``. Never null."""
        codings, trees = self.codings, self.trees

        @F.arrow_udf("double")
        def predict(numeric: pa.Array, categorical: pa.Array) -> pa.Array:
            return pa.array(
                trees.margins(
                    encode_arrays(numeric, categorical, codings), np.zeros(len(numeric))
                )
            )

        return predict(*feature_arrays(df, codings))

    def probability(self, df: DataFrame) -> Column:
        return 1 / (1 + F.exp(-self.log_odds(df)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the features, their encodings and the trees to a single JSON file."""
        trees = {name: array.tolist() for name, array in self.trees._asdict().items()}
        features = [coding._asdict() for coding in self.codings]
        StoredPath(spark, path).write_text(
            json.dumps({"features": features, "trees": trees})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        saved = json.loads(StoredPath(spark, path).read_text())
        arrays = {name: np.array(values) for name, values in saved["trees"].items()}
        trees = Forest(**arrays) if saved["features"] else Forest.blank(0, depth=0)
        return cls([FeatureCoding(**coding) for coding in saved["features"]], trees)


def score_blocks(table: EncodedTable, models: Sequence[BoostedModel]) -> DataFrame:
    """Score the table with models that share its encodings. Return ``model``, ``label`` and ``score`` (log-odds)."""
    forests = [
        (model.segment, table.places(model.features), model.trees) for model in models
    ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in deserialize_blocks(batches):
            for model_idx, (segment, columns, trees) in enumerate(forests):
                if segment == block.segment:
                    scores = trees.margins(
                        [block.codes[col_idx] for col_idx in columns],
                        np.zeros(len(block.labels)),
                    )
                    yield pa.record_batch(
                        {
                            "model": np.full(len(scores), model_idx),
                            "label": block.labels,
                            "score": scores,
                        }
                    )

    return table.blocks.mapInArrow(
        score_partition, "model long, label byte, score double"
    )


def count_leaf_rows(table: EncodedTable, model: BoostedModel) -> np.ndarray:
    """Count the rows of the model's segment that fall into each leaf of each tree."""
    segment = model.segment
    columns = table.places(model.features)
    trees = model.trees

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(trees.leaf_value.shape, np.int64)
        for block in (
            block for block in deserialize_blocks(batches) if block.segment == segment
        ):
            for tree_idx, tree_counts in enumerate(counts):
                tree_counts += np.bincount(
                    trees.leaves(tree_idx, [block.codes[i] for i in columns]),
                    minlength=len(tree_counts),
                )
        yield pa.record_batch({"leaf": np.arange(counts.size), "n": counts.reshape(-1)})

    leaf_totals = (
        table.blocks.mapInArrow(count_partition, "leaf long, n long")
        .groupBy("leaf")
        .sum("n")
        .collect()
    )
    return np.reshape([n for _, n in sorted(leaf_totals)], trees.leaf_value.shape)
