"""Shared workflow inputs: the training and validation tables, their features and label, and a model evaluator."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from thresher.functions.values import column, level_of, number_of
from thresher.functions.variables import PROBE_VARIABLE
from thresher.learner.blocks import EncodedTable, encode_table
from thresher.learner.boosting import ModelPlan, fit_in_groups
from thresher.learner.encoding import SEGMENT_COLUMN, Encoding
from thresher.learner.model import BoostedModel, score_blocks
from thresher.operators.dictionary import Features, get_enabled_features
from thresher.operators.labels import Label
from thresher.operators.logged_models import METRICS
from thresher.operators.metrics import compute_auc_metrics, count_classes
from thresher.operators.prepare import add_probe, normalize_columns, union_splits
from thresher.operators.rankings import collect_ranked_features
from thresher.plans.parallel import run_concurrently
from thresher.settings import LearnerSettings, ProbeSettings

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """A model with its ROC AUC and PR AUC per split. A metric is None if its split lacks the required classes."""

    model: BoostedModel
    metrics: dict[str, float | None]


class Segments(NamedTuple):
    """One segment per value of ``column`` in ``levels``, indexed in that order and encoded and fitted separately."""

    column: str
    levels: Sequence[str]

    def mark(self, df: DataFrame) -> DataFrame:
        segment_id = (
            F.array_position(F.lit(list(self.levels)), level_of(df, self.column)).cast(
                "int"
            )
            - 1
        )
        return df.withColumn(SEGMENT_COLUMN, segment_id).filter(
            F.col(SEGMENT_COLUMN) >= 0
        )


class FeatureSubsetEvaluator:
    """Fits and evaluates any feature subset on a training and an optional validation table, each encoded once.

    A row's values for ``sampling_features`` (default: all features) determine which trees sample it. The ``dropped``
    features still affect sampling but are not encoded.
    """

    def __init__(
        self,
        train: DataFrame,
        valid: DataFrame | None,
        features: Features,
        label: Label,
        learner: LearnerSettings,
        sampling_features: Sequence[str] = (),
        segments: Segments | None = None,
        dropped: Iterable[str] = (),
    ):
        splits = {"train": train} | ({} if valid is None else {"valid": valid})
        add_segment_id = (
            segments.mark
            if segments
            else lambda df: df.withColumn(SEGMENT_COLUMN, F.lit(0))
        )
        self._splits = {split: add_segment_id(df) for split, df in splits.items()}
        self._features = features.only(set(features.names) - set(dropped))
        self._label = label
        self._learner = learner
        self._drawn_by = features.only(sampling_features or features.names)
        self._tables: dict[str, EncodedTable] = {}
        self._ahead: dict[ModelPlan, Evaluation] = {}

        labels = union_splits(
            self._splits,
            lambda df: df.select(SEGMENT_COLUMN, label.of(df).alias("label")),
        )
        counts = {
            row[:2]: row[2:]
            for row in count_classes(labels, ["split", SEGMENT_COLUMN]).collect()
        }
        segment_ids = range(len(segments.levels) if segments else 1)
        self.segment_rows = {
            split: [sum(counts.get((split, i), ())) for i in segment_ids]
            for split in ("train", "valid")
        }
        self.train_rows, self.valid_rows = map(sum, self.segment_rows.values())
        self.has_both_classes = all(
            min(counts.get(("train", i), [0])) > 0 for i in segment_ids
        )

    def encode(self) -> dict[str, EncodedTable]:
        """Return the encoded tables by split. They are built on the first call, which must precede concurrent use."""
        if not self._tables:
            train = self._label.rows(self._splits["train"])
            row_counts = self.segment_rows
            encoding = Encoding(
                train, self._features, len(row_counts["train"]), self._learner.max_bins
            )
            tasks = (
                partial(
                    encode_table,
                    df,
                    self._label,
                    self._features,
                    encoding,
                    self._drawn_by,
                    row_counts[split],
                )
                for split, df in self._splits.items()
            )
            self._tables = dict(
                zip(self._splits, run_concurrently(train.sparkSession, tasks))
            )
        return self._tables

    def fit(self, plans: Sequence[ModelPlan]) -> list[BoostedModel]:
        """Fit one model per plan, sharing table scans between models."""
        return [
            model
            for models in fit_in_groups(self.encode()["train"], plans)
            for model in models
        ]

    def evaluate(self, plans: Sequence[ModelPlan]) -> Iterator[Evaluation]:
        """Fit and evaluate one model per plan, yielding the results in order as soon as each is ready."""
        cached = [self._ahead.get(_to_cache_key(plan)) for plan in plans]
        groups = fit_in_groups(
            self.encode()["train"],
            [plan for plan, result in zip(plans, cached) if result is None],
        )
        computed = (
            result
            for models in groups
            for result in map(Evaluation, models, self.measure(models))
        )
        for result in cached:
            yield result or next(computed)

    def evaluate_ahead(self, plans: Sequence[ModelPlan]) -> None:
        """Precompute and cache results for :meth:`evaluate`, so models from different workflows share table scans."""
        self._ahead |= dict(zip(map(_to_cache_key, plans), self.evaluate(plans)))

    def evaluate_features(self, features: Sequence[str]) -> Evaluation:
        """Fit and evaluate a single model with this evaluator's learner settings."""
        return next(self.evaluate([ModelPlan(features, self._learner)]))

    def measure(self, models: Sequence[BoostedModel]) -> list[dict[str, float | None]]:
        """Compute exact ROC AUC and PR AUC for models fitted by this evaluator, in a single aggregation."""
        scored = union_splits(
            {
                split: score_blocks(table, models)
                for split, table in self.encode().items()
            }
        ).persist()
        try:
            metric_rows = compute_auc_metrics(scored, ["model", "split"]).collect()
        finally:
            scored.unpersist()
        metrics = [dict.fromkeys(METRICS) for _ in models]
        for row in metric_rows:
            metrics[row.model] |= {
                f"auc_{row.split}": row.auc,
                f"prauc_{row.split}": row.prauc,
            }
        return metrics


@dataclass(frozen=True, eq=False)
class Study:
    """The inputs of a feature selection run. Build one with :meth:`from_dictionary`.

    ``columns`` lists the training table's original columns. ``enabled`` lists the features enabled in the dictionary,
    sorted, and ``ranked`` those in the ranking, best first. ``features`` holds the types of both and of the probe.
    ``on_model`` is called with the record of each baseline, forward and elimination model as soon as it is logged.
    Features in ``dropped`` must not be used by any model.
    """

    train: DataFrame
    valid: DataFrame | None
    label: Label
    learner: LearnerSettings
    probe: ProbeSettings | None
    columns: list[str]
    enabled: list[str]
    ranked: list[str]
    features: Features
    on_model: Callable[[Mapping], None] = lambda record: None
    dropped: frozenset[str] = frozenset()

    @classmethod
    def from_dictionary(
        cls,
        train: DataFrame,
        valid: DataFrame | None,
        dictionary: DataFrame,
        label: Label,
        learner: LearnerSettings | None = None,
        ranking: DataFrame | None = None,
        probe: ProbeSettings | None = None,
    ) -> "Study":
        """Build a study from a feature dictionary.

        The forward curve requires a ``ranking``; elimination requires a ``probe`` and a validation table.
        """
        train = normalize_columns(train)
        valid = None if valid is None else normalize_columns(valid)
        columns = train.columns
        ranked = (
            []
            if ranking is None
            else collect_ranked_features(ranking, dictionary, columns, label.target)
        )
        if label.target in ranked:
            log.warning("Skipping the target '%s' in the ranking", label.target)
            ranked.remove(label.target)
        if probe is not None:
            train, valid, dictionary = add_probe(train, valid, dictionary, probe)
        features = get_enabled_features(dictionary, train.columns, label.target)
        enabled = sorted(set(features.names) & set(columns))
        if disabled := set(ranked) - set(enabled):
            features |= get_enabled_features(
                dictionary.withColumn("used", F.lit(True)),
                sorted(disabled),
                label.target,
            )
            features |= _infer_feature_types(
                train, sorted(disabled - set(features.names))
            )
        return cls(
            train,
            valid,
            label,
            learner or LearnerSettings(),
            probe,
            columns,
            enabled,
            ranked,
            features,
        )

    def only_ranked(self) -> "Study":
        """Return a copy restricted to the ranked features, so that other columns are not read."""
        enabled = [name for name in self.enabled if name in self.ranked]
        return replace(
            self,
            enabled=enabled,
            features=self.features.only([*self.ranked, PROBE_VARIABLE]),
        )

    def without(self, names: Iterable[str]) -> "Study":
        """Return a study that skips encoding ``names``, unless the evaluator has already been built.

        Models fitted on the remaining features are unaffected.
        """
        return (
            self
            if "workbench" in vars(self)
            else replace(self, dropped=self.dropped.union(names))
        )

    @property
    def spark(self) -> SparkSession:
        return self.train.sparkSession

    @cached_property
    def workbench(self) -> FeatureSubsetEvaluator:
        """The evaluator over the full training and validation tables, shared by all workflows on this study."""
        tables = self.train, self.valid
        evaluator = FeatureSubsetEvaluator(
            *tables,
            self.features,
            self.label,
            self.learner,
            self.enabled,
            dropped=self.dropped,
        )
        if not evaluator.has_both_classes:
            classes = f"{self.label.negative!r} and {self.label.positive!r}"
            raise ValueError(
                f"The training table must hold both classes of '{self.label.target}': {classes}"
            )
        log.info(
            "Labelled rows: %d for training, %d for validation",
            evaluator.train_rows,
            evaluator.valid_rows,
        )
        return evaluator


def sort_by_gain(gains: dict[str, float]) -> list[str]:
    """Sort names by descending gain, then by name. The probe wins ties, so a feature must beat it to be kept."""
    return sorted(gains, key=lambda name: (-gains[name], name != PROBE_VARIABLE, name))


def _to_cache_key(plan: ModelPlan) -> ModelPlan:
    return plan._replace(features=tuple(sorted(plan.features)))


def _infer_feature_types(train: DataFrame, names: Sequence[str]) -> Features:
    """Infer feature types for columns that have none in the dictionary.

    A column is numerical if it has a numeric type or holds strings whose non-blank values all parse as numbers.
    """
    types = {field.name: field.dataType for field in train.schema}
    numerical = [name for name in names if isinstance(types.get(name), NumericType)]
    string_cols = [name for name in names if isinstance(types.get(name), StringType)]
    if string_cols:
        checks = (
            F.bool_and(
                (F.trim(column(name)) == "") | number_of(train, name).isNotNull()
            )
            for name in string_cols
        )
        numerical += [
            name
            for name, is_numeric in zip(string_cols, train.agg(*checks).first())
            if is_numeric
        ]
    return Features.of(numerical, names)
