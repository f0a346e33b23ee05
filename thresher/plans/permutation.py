"""Permutation importance (Breiman, 2001): the drop in validation AUC when one feature's values are shuffled."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.functions.batches import to_binary_array, flatten_bytes
from thresher.learner.boosting import ModelPlan
from thresher.learner.encoding import encode_arrays, feature_arrays
from thresher.learner.model import BoostedModel
from thresher.operators.labels import Label
from thresher.operators.metrics import compute_auc_from_counts, count_classes
from thresher.operators.ordered import with_shuffled_index, with_range_slices
from thresher.operators.skew import get_task_count
from thresher.operators.small import create_small_df
from thresher.plans.study import Study
from thresher.sources.storage import materialize

UNSHUFFLED = -1


def permutation_importance(study: Study, seed: int = 42) -> DataFrame:
    """Fit the baseline once and rank the enabled features by the drop in AUC when each is shuffled."""
    (model,) = replace(study, valid=None).workbench.fit(
        [ModelPlan(study.enabled, study.learner)]
    )
    counts = count_classes(
        score_with_shuffled_features(model, study.valid, study.label, seed),
        ["shuffled", "score"],
    )
    # Shuffling one feature barely changes the score quantiles, so take all range boundaries from the unshuffled scores.
    baseline_scores = study.label.rows(study.valid).select(
        model.log_odds(study.valid).alias("score")
    )
    sliced_counts = with_range_slices(counts, [], "score", baseline_scores)
    aucs = {
        row.shuffled: row.auc
        for row in compute_auc_from_counts(sliced_counts, ["shuffled"]).collect()
    }

    baseline_auc = aucs.get(UNSHUFFLED)
    shuffled_aucs = {
        name: aucs.get(idx, baseline_auc) for idx, name in enumerate(model.features)
    }
    auc_drops = [
        {
            "feature": name,
            "auc_shuffled": auc,
            "auc_drop": None if baseline_auc is None else baseline_auc - auc,
        }
        for name, auc in shuffled_aucs.items()
    ]
    auc_drops.sort(key=lambda drop: (-(drop["auc_drop"] or 0), drop["feature"]))
    rows = (
        drop | {"auc_valid": baseline_auc, "rank": rank}
        for rank, drop in enumerate(auc_drops, start=1)
    )
    schema = "feature string, auc_valid double, auc_shuffled double, auc_drop double, rank int"
    return create_small_df(study.spark, rows, schema)


def score_with_shuffled_features(
    model: BoostedModel, df: DataFrame, label: Label, seed: int
) -> DataFrame:
    """Score the table unchanged, then once per feature the model uses, with that feature shuffled.

    The ``shuffled`` column holds the feature's index, or ``UNSHUFFLED``. Each row is joined to one donor row, sampled
    from the whole table without replacement, and swaps in one donor feature at a time. The table is therefore permuted
    only once, regardless of the number of features.
    """
    codings, trees = model.codings, model.trees
    row_type = np.dtype(
        [(str(idx), coding.code_type) for idx, coding in enumerate(codings)]
    )

    @F.arrow_udf("binary")
    def pack_codes(numbers: pa.Array, levels: pa.Array) -> pa.Array:
        records = np.rec.fromarrays(
            encode_arrays(numbers, levels, codings), row_type, len(numbers)
        )
        return to_binary_array(
            np.frombuffer(records.tobytes(), np.uint8),
            np.arange(len(numbers) + 1) * row_type.itemsize,
        )

    encoded_df = label.rows(df).select(
        F.monotonically_increasing_id().alias("row_id"),
        label.of(df).alias("label"),
        pack_codes(*feature_arrays(df, codings)).alias("codes"),
    )
    encoded_df = materialize(encoded_df)
    donors = with_shuffled_index(
        encoded_df.selectExpr("row_id", "codes AS donated"), ["row_id"], seed + 1
    ).drop("row_id")
    # Set the partition count explicitly, because scoring is far more expensive than the data size suggests.
    pairs = with_shuffled_index(encoded_df, ["row_id"], seed).repartition(
        get_task_count(df.sparkSession), "position"
    )
    pairs = pairs.join(donors.hint("merge"), "position")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"]
            original_rows, donor_rows = (
                np.ndarray(len(labels), row_type, flatten_bytes(batch[col_name])[0])
                for col_name in ("codes", "donated")
            )
            codes = [original_rows[name].copy() for name in row_type.names]
            margins = trees.margins(codes, np.zeros(len(labels)))
            yield pa.record_batch(
                {
                    "shuffled": np.full(len(margins), UNSHUFFLED),
                    "label": labels,
                    "score": margins,
                }
            )
            for idx, delta in trees.swap_effects(
                codes, [donor_rows[name].copy() for name in row_type.names]
            ).items():
                yield pa.record_batch(
                    {
                        "shuffled": np.full(len(margins), idx),
                        "label": labels,
                        "score": margins + delta,
                    }
                )

    return pairs.select("label", "codes", "donated").mapInArrow(
        score_batches, "shuffled long, label int, score double"
    )
