"""Synthetic data whose label depends on ``spend``, whether ``balance`` is missing, and one category of ``segment``."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

DICTIONARY_SCHEMA = (
    "line_no bigint, feature string, used boolean, feature_type string, missing double"
)
SIGNAL_FEATURES = {"spend", "balance", "segment"}
FEATURE_TYPES = dict.fromkeys(
    ["spend", "balance", "noise_a", "noise.b", "flat", "empty"], "Numerical"
)
FEATURE_TYPES |= dict.fromkeys(["segment", "status", "one_level"], "Categorical")


def make_synthetic_rows(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate synthetic rows, a few of which have a null label.

    The ``giveaway`` column leaks the label and is not in the data dictionary.
    """
    rng = np.random.default_rng(seed)
    spend = rng.normal(size=n_rows)
    is_balance_missing = rng.random(n_rows) < 0.3
    segment = rng.choice(np.array(["a.1", "b;2", "c", "d", "", None]), n_rows)
    log_odds = 2 * spend + 2 * is_balance_missing + 3 * (segment == "b;2") - 2
    label = (rng.logistic(size=n_rows) < log_odds).astype(int)
    return pd.DataFrame(
        {
            "id": np.arange(n_rows) + seed * n_rows,
            "spend": spend,
            "balance": np.where(is_balance_missing, np.nan, rng.normal(size=n_rows)),
            "noise_a": rng.integers(3, size=n_rows),
            "noise.b": rng.integers(4, size=n_rows),
            "flat": 7,
            "empty": np.nan,
            "segment": segment,
            "status": rng.choice(["open", "closed"], n_rows),
            "one_level": "x",
            "giveaway": label,
            "y": pd.array(np.where(np.arange(n_rows) % 50 == 49, None, label), "Int64"),
        }
    )


def make_synthetic_dictionary(spark: SparkSession) -> DataFrame:
    rows = [
        (line_no, name.upper(), True, feature_type, None)
        for line_no, (name, feature_type) in enumerate(FEATURE_TYPES.items())
    ]
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)
