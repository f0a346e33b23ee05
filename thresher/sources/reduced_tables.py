"""Write the final output of a selection run: the observation tables reduced to the selected features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from thresher.functions.values import column
from thresher.operators.dictionary import Features
from thresher.operators.prepare import cast_features
from thresher.sources.lists import write_feature_list
from thresher.sources.storage import overwrite_parquet


def write_reduced_tables(
    splits: Mapping[str, DataFrame],
    selected_features: Features,
    passthrough_cols: Sequence[str],
    output: str,
) -> dict[str, DataFrame]:
    """Write all rows of each split, keeping ``passthrough_cols`` unchanged and casting ``selected_features``.

    Each split overwrites ``output/{name}``, and the feature list is written alongside. Return the tables as read back.
    """
    features = selected_features.only(
        set(selected_features.names) - set(passthrough_cols)
    )
    columns = [column(name) for name in (*passthrough_cols, *sorted(features.names))]
    reduced_tables = {
        name: overwrite_parquet(
            cast_features(df, features).select(*columns), f"{output}/{name}"
        )
        for name, df in splits.items()
    }
    spark = next(iter(splits.values())).sparkSession
    write_feature_list(
        spark, sorted(selected_features.names), f"{output}/chosen_features.csv"
    )
    return reduced_tables
