"""Keeps a key-based sample up to date, so that feature selection runs never reuse a stale sample."""

from pyspark.sql import DataFrame

from thresher.settings import SAMPLE_FRACTION, SAMPLE_SEED
from thresher.sources.samples import sample_rows
from thresher.streaming.runner import AppendOnlyTable


def build_streaming_sample(
    stream_df: DataFrame,
    output: str,
    key: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> AppendOnlyTable:
    """Return an append-only table of sampled rows with all columns. Sampling uses only the key, so it is stateless."""
    return AppendOnlyTable(sample_rows(stream_df, fraction, seed, key), output)
