"""Approximate ROC AUC and PR AUC from a fixed-size histogram per model.

The scored rows are scanned twice, and shuffled only if there are too many models to broadcast their bin edges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thresher.operators.lookup import LookupTable
from thresher.operators.metrics import (
    CLASS_COUNT_COLUMNS,
    integrate_curves,
    count_classes,
)


def approx_auc_metrics(
    scored: DataFrame, by: Sequence[str], resolution_bits: int = 10
) -> DataFrame:
    """Estimate ``auc`` and ``prauc`` from exact class counts in score bins.

    The bin edges are 2**``resolution_bits`` quantiles of each model's *positive-class* scores, so they adapt to tightly
    clustered scores. A score equal to an edge gets its own bin, which keeps frequent ties exact. Only the ordering
    within the other bins is lost, and each of those holds at most about 0.1% of the positives. At the default
    resolution, this bounds the error to 0.001 for ``auc`` and 0.01 for ``prauc``.
    """
    num_quantiles = 2**resolution_bits
    probabilities = ", ".join(
        f"{k / (num_quantiles - 2)!r}D" for k in range(num_quantiles - 1)
    )
    quantiles = F.expr(
        f"array_distinct(percentile_approx(score, array({probabilities}), {8 * num_quantiles})) AS edges"
    )
    df = LookupTable(scored.filter("label = 1").groupBy(*by).agg(quantiles), by).attach(
        scored, "left"
    )

    # Unroll the binary search into projections so that it is compiled together with the join and the aggregation.
    df = df.withColumn("below", F.lit(0))
    for bit in reversed(range(resolution_bits)):
        step = 2**bit
        df = df.withColumn(
            "below",
            F.expr(
                f"IF(get(edges, below + {step - 1}) < score, below + {step}, below)"
            ),
        )
    bins = count_classes(
        df.withColumn("bin", F.expr("2 * below + int(get(edges, below) <=> score)")),
        [*by, "bin"],
    )

    cumulative_window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    return integrate_curves(
        bins.withColumns(
            {
                f"{name}_through": F.sum(name).over(cumulative_window)
                for name in CLASS_COUNT_COLUMNS
            }
        ),
        by,
    )
