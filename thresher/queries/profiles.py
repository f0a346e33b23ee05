"""Data profiling and data quality jobs to run before feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.operators import profiling
from thresher.operators.cells import lookup_feature_name
from thresher.operators.dictionary import Features, get_declared_sentinels
from thresher.operators.quantiles import approx_bin_edges
from thresher.operators.screening import detect_row_order_leakage, detect_target_leakage
from thresher.queries.folder import (
    ACCOUNT_KEY,
    LABEL,
    SUBSCRIBER_KEY,
    TARGET,
    DataFolder,
)
from thresher.settings import SAMPLE_FRACTION, SAMPLE_SEED


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values silently lost in the cast to double, and sentinel values a model would treat as numbers."""
    data = DataFolder(spark, data_dir)
    return profiling.audit_cast_loss(
        data.splits, data.features, get_declared_sentinels(data.dictionary)
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per numerical feature in both splits, to find empty and near-constant features."""
    data = DataFolder(spark, data_dir)
    return profiling.profile_numerical_features(data.splits, data.features)


def level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count and churn rate per categorical level in both splits, to find rare, new and unstable levels."""
    data = DataFolder(spark, data_dir)
    profile = profiling.profile_categorical_levels(data.splits, data.features, LABEL)
    return profile.withColumnsRenamed(
        {f"{split}_rate": f"{split}_churn_rate" for split in data.splits}
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and validation splits."""
    data = DataFolder(spark, data_dir)
    return profiling.compute_feature_drift(data.train, data.valid, data.features)


def sample_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numerical feature and label means between the key-based 10% sample and the full training table."""
    data = DataFolder(spark, data_dir)
    features_with_label = data.features | Features.of([TARGET])
    return profiling.compute_sample_fidelity(
        data.train, features_with_label, SUBSCRIBER_KEY, SAMPLE_FRACTION, SAMPLE_SEED
    )


def row_order_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect raw exports whose row order predicts churn, where a row-number probe would outrank real features."""
    return detect_row_order_leakage(
        DataFolder(spark, data_dir).lines("extract_lines"), TARGET
    )


def target_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect training columns, enabled or not, that leak the target in a single split and must not be features."""
    return detect_target_leakage(DataFolder(spark, data_dir).train, LABEL)


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation subscribers and accounts that also appear in training, which inflates validation AUC."""
    data = DataFolder(spark, data_dir)
    return profiling.compute_split_overlap(
        data.train, data.valid, [SUBSCRIBER_KEY, ACCOUNT_KEY]
    )


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 31 approximate edges that divide each numerical feature into equal-frequency bins."""
    data = DataFolder(spark, data_dir)
    edges = approx_bin_edges(data.train, data.features, bins=32).select(
        "*", F.posexplode("edges").alias("place", "edge")
    )
    feature_name = lookup_feature_name(data.features.numerical)
    return edges.select(
        feature_name.alias("feature"),
        (F.col("place") + 1).alias("edge_no"),
        "filled",
        "edge",
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every training column, to find IDs and high-cardinality categoricals."""
    return profiling.approx_distinct_counts(DataFolder(spark, data_dir).train)
