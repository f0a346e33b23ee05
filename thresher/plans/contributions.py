"""Per-prediction feature contributions (Shapley values)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.functions.batches import rebatch
from thresher.functions.values import column
from thresher.learner import shapley
from thresher.learner.blocks import BLOCK_ROWS
from thresher.learner.boosting import ModelPlan
from thresher.learner.encoding import encode_arrays, feature_arrays
from thresher.learner.model import count_leaf_rows
from thresher.operators.cells import ensure_parallelism
from thresher.plans.study import Study, sort_by_gain
from thresher.sources.lists import write_feature_list
from thresher.sources.storage import stored

# Maximum contributions (rows times features) per block. The trees' Shapley value tables are built once per block.
BLOCK_CELLS = 2**21


def compute_feature_contributions(
    study: Study, df: DataFrame, passthrough_cols: Sequence[str], ranking_file: str
) -> DataFrame:
    """Fit the baseline and explain its ``log_odds`` for each row of ``df``, keeping ``passthrough_cols``.

    ``contributions`` holds the Shapley values of the enabled features in name order, which sum to ``log_odds`` minus
    ``base``. The features are written to ``ranking_file`` in descending order of mean absolute contribution.
    """
    (model,) = study.workbench.fit([ModelPlan(study.enabled, study.learner)])
    codings = model.codings
    trees = model.trees
    covers = count_leaf_rows(study.workbench.encode()["train"], model)
    feature_indices = [model.features.index(name) for name in study.enabled]
    block_rows = max(1, min(BLOCK_ROWS, BLOCK_CELLS // max(1, len(codings))))

    @F.arrow_udf("struct<log_odds: double, contributions: array<double>>")
    def explain(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for block in rebatch(
            (
                pa.record_batch(list(arrays), ["numbers", "levels"])
                for arrays in batches
            ),
            block_rows,
        ):
            codes = encode_arrays(*block.columns, codings)
            num_rows = block.num_rows
            values = shapley.contributions(trees, covers, codes, num_rows)[
                feature_indices
            ].T.reshape(-1)
            contributions = pa.ListArray.from_arrays(
                np.arange(num_rows + 1, dtype=np.int32) * len(codes), values
            )
            log_odds = trees.margins(codes, np.zeros(num_rows))
            yield pa.StructArray.from_arrays(
                [log_odds, contributions], ["log_odds", "contributions"]
            )

    passthrough = list(map(column, passthrough_cols))
    base_value = F.lit(shapley.expected_margin(trees, covers)).alias("base")
    explained = ensure_parallelism(df).select(
        *passthrough, explain(*feature_arrays(df, codings)).alias("_parts")
    )
    explained = stored(
        explained.select(
            *passthrough, "_parts.log_odds", base_value, "_parts.contributions"
        )
    )
    mean_abs = dict(
        explained.select(F.posexplode("contributions"))
        .groupBy("pos")
        .agg(F.avg(F.abs("col")))
        .collect()
    )
    ranked = sort_by_gain(
        {name: mean_abs.get(pos, 0.0) for pos, name in enumerate(study.enabled)}
    )
    write_feature_list(study.spark, ranked, ranking_file)
    return explained
