"""Uncertainty estimates for ROC AUC: bootstrap confidence intervals and paired standard errors."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thresher.operators.lookup import LookupTable
from thresher.operators.metrics import (
    CLASS_COUNT_COLUMNS,
    merge_score_ranges,
    count_classes_by_score,
    compute_threshold_counts,
    with_auc,
)
from thresher.operators.ordered import SLICE_COLUMN
from thresher.sources.storage import materialize

SCORES_PER_CHUNK = 256
# Up to this many tied rows are sampled individually, which is faster than seeding a generator to sample their total.
MAX_PER_ROW_DRAWS = 16
# Inverse CDF lookup table for Poisson(1), indexed by 16 random bits.
UNIT_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def bootstrap_auc_interval(
    scored_df: DataFrame,
    by: Sequence[str],
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute the exact ``auc`` and its percentile interval (``auc_low``, ``auc_high``) per model with both classes.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006), in which each resample gives each row a Poisson(1) weight.
    Resamples are never materialized. Spark sorts each range slice of scores and a task streams through it, emitting
    three totals per resample. Weights are seeded from a hash of the score, so they do not depend on the slicing.
    """
    counts = count_classes_by_score(scored_df, by).withColumn(
        "stream", F.xxhash64(F.lit(seed), *by, "score")
    )
    keys = [*by, SLICE_COLUMN]
    totals_schema = StructType.fromDDL(
        "resample bigint, positives bigint, negatives bigint, wins double"
    )

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in itertools.groupby(
            _chunk_by_slice(batches), lambda chunk: chunk["slice_id"][0].as_py()
        ):
            first_chunk = next(chunks)
            key_batch = first_chunk.select(keys).take(np.zeros(resamples + 1, np.int64))
            totals = _compute_resampled_totals(
                itertools.chain([first_chunk], chunks), resamples
            )
            yield pa.record_batch(
                [*key_batch.columns, np.arange(resamples + 1), *totals],
                names=keys + totals_schema.names,
            )

    sorted_counts = counts.repartition(*keys).sortWithinPartitions(*keys, "score")
    keyed_counts = sorted_counts.withColumn(
        "slice_id", F.xxhash64(*keys, *(F.isnull(key) for key in keys))
    )
    slice_totals = keyed_counts.mapInArrow(
        resample_partition, StructType([*counts.select(*keys).schema, *totals_schema])
    )
    aucs = with_auc(merge_score_ranges(slice_totals, [*by, "resample"], SLICE_COLUMN))
    is_observed = F.col("resample") == 0
    resampled_auc = F.when(~is_observed, F.col("auc"))
    tail_prob = (1 - confidence) / 2
    intervals = aucs.groupBy(*by).agg(
        F.percentile(resampled_auc, tail_prob).alias("auc_low"),
        F.percentile(resampled_auc, 1 - tail_prob).alias("auc_high"),
        *(
            F.max(F.when(is_observed, F.col(name))).alias(name)
            for name in (*CLASS_COUNT_COLUMNS, "auc")
        ),
    )
    return intervals.filter("auc IS NOT NULL").select(
        *by, *CLASS_COUNT_COLUMNS, "auc", "auc_low", "auc_high"
    )


def compare_with_first_step(
    scored_df: DataFrame, trial_col: str, step_col: str, case_col: str
) -> DataFrame:
    """Compare each later model's AUC with that of the first model in its trial, on the cases scored by both.

    ``std_error`` is the standard error of the difference, from the paired test of DeLong, DeLong and Clarke-Pearson
    (1988). Placement values are derived from running counts, which avoids a cross join of positives and negatives.
    """
    cases = materialize(
        scored_df.groupBy(trial_col, step_col, case_col, "label").agg(
            F.max("score").alias("score")
        )
    )
    cases = LookupTable(
        cases.groupBy(trial_col).agg(F.min(step_col).alias("base_step")), [trial_col]
    ).attach(cases)
    base_score = F.col("score").alias("base_score")
    base_df = cases.filter(F.col(step_col) == F.col("base_step")).select(
        trial_col, case_col, "label", base_score
    )
    later_df = cases.filter(F.col(step_col) > F.col("base_step"))
    pairs = later_df.withColumnRenamed("score", "step_score").join(
        base_df, [trial_col, case_col, "label"]
    )
    pairs = materialize(
        pairs.select(trial_col, step_col, "label", "base_score", "step_score")
    )

    exploded_scores = F.posexplode(F.array("base_score", "step_score")).alias(
        "side", "score"
    )
    placements = compute_threshold_counts(
        pairs.select(trial_col, step_col, "label", exploded_scores),
        [trial_col, step_col, "side"],
    ).select(
        trial_col,
        step_col,
        "side",
        "score",
        F.expr(
            "negatives_total - negatives_through + negatives / 2 AS negatives_beaten"
        ),
        F.expr("positives_through - positives / 2 AS positives_above"),
    )
    placement_lookup = LookupTable(placements, [trial_col, step_col, "side", "score"])
    for side, prefix in enumerate(("base", "step")):
        joined = placement_lookup.attach(
            pairs.withColumns({"side": F.lit(side), "score": F.col(f"{prefix}_score")})
        )
        wins = F.expr("IF(label = 1, negatives_beaten, positives_above)")
        pairs = joined.select(*pairs.columns, wins.alias(f"{prefix}_wins"))

    stats = (
        pairs.unionByName(
            later_df.select(trial_col, step_col), allowMissingColumns=True
        )
        .groupBy(trial_col, step_col)
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
            F.expr("avg(base_wins) FILTER (WHERE label = 1) AS base_mean"),
            F.expr("avg(step_wins) FILTER (WHERE label = 1) AS step_mean"),
            F.expr(
                "var_samp(step_wins - base_wins) FILTER (WHERE label = 1) AS positive_spread"
            ),
            F.expr(
                "var_samp(step_wins - base_wins) FILTER (WHERE label = 0) AS negative_spread"
            ),
        )
    )
    variance = (
        "try_divide(positive_spread, pow(negatives, 2) * positives)"
        " + try_divide(negative_spread, pow(positives, 2) * negatives)"
    )
    return stats.select(
        trial_col,
        step_col,
        *CLASS_COUNT_COLUMNS,
        F.expr("try_divide(base_mean, negatives) AS base_auc"),
        F.expr("try_divide(step_mean, negatives) AS step_auc"),
        F.expr(f"sqrt({variance}) AS std_error"),
    )


def _chunk_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``SCORES_PER_CHUNK`` rows that never cross a slice boundary."""
    for batch in filter(len, batches):
        ids = batch["slice_id"].to_numpy()
        bounds = {
            *range(0, len(ids), SCORES_PER_CHUNK),
            *np.flatnonzero(ids[1:] != ids[:-1]) + 1,
            len(ids),
        }
        yield from (
            batch[start:end] for start, end in itertools.pairwise(sorted(bounds))
        )


def _compute_resampled_totals(
    chunks: Iterator[pa.RecordBatch], resamples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the positives, negatives and wins of one sorted slice. Index 0 is observed; the rest are resamples."""
    positives, negatives = np.zeros((2, resamples + 1), np.int64)
    wins = np.zeros(resamples + 1)
    for chunk in chunks:
        seeds = chunk["stream"].to_numpy().view(np.uint64)
        sampled_positives = _draw_poisson_counts(
            chunk["positives"].to_numpy(), seeds, resamples
        )
        sampled_negatives = _draw_poisson_counts(
            chunk["negatives"].to_numpy(), ~seeds, resamples
        )
        negatives_below = (
            negatives + sampled_negatives.cumsum(axis=0) - sampled_negatives / 2
        )
        wins += (sampled_positives * negatives_below).sum(axis=0)
        positives += sampled_positives.sum(axis=0)
        negatives += sampled_negatives.sum(axis=0)
    return positives, negatives, wins


def _draw_poisson_counts(
    counts: np.ndarray, seeds: np.ndarray, resamples: int
) -> np.ndarray:
    """Return each score's observed count followed by Poisson draws with that mean, using only that score's seed."""
    samples = np.zeros((len(counts), resamples + 1), np.int64)
    samples[:, 0] = counts
    for row in range(min(counts.max(), MAX_PER_ROW_DRAWS)):
        indices = np.flatnonzero((row < counts) & (counts <= MAX_PER_ROW_DRAWS))
        samples[indices, 1:] += UNIT_POISSON_TABLE.take(
            _generate_random_bits(seeds[indices] + row, resamples)
        )
    for i in np.flatnonzero(counts > MAX_PER_ROW_DRAWS):
        samples[i, 1:] = np.random.default_rng(seeds[i]).poisson(counts[i], resamples)
    return samples


def _generate_random_bits(seeds: np.ndarray, length: int) -> np.ndarray:
    """Generate ``length`` 16-bit values per seed with a vectorized SplitMix64 (Steele, Lea and Flood, 2014)."""
    state = (
        seeds[:, None]
        + np.arange(1, length // 4 + 2, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return (state ^ (state >> 31)).view(np.uint16)[:, :length]
