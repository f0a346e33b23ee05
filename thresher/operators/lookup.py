"""Many-to-one joins that handle skewed join keys."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    NumericType,
    StringType,
    StructField,
)

from thresher.functions.values import column
from thresher.operators.skew import (
    compute_range_boundaries,
    find_hot_key_hashes,
    hash_key,
)
from thresher.sources.storage import materialize

# Maximum size to broadcast, unless spark.sql.autoBroadcastJoinThreshold is higher.
BROADCAST_THRESHOLD_BYTES = 32 * 2**20


class LookupTable:
    """A table with one row per join key, materialized and sized once for joining to larger tables.

    The table is broadcast if its estimated size is within the limit. Otherwise a salted sort-merge join spreads each
    hot key over a number of tasks proportional to its share of the rows.
    """

    def __init__(self, table: DataFrame, join_keys: Sequence[str]):
        self.table = materialize(table)
        self._keys = list(join_keys)
        size_bytes = self.table.agg(
            F.sum(sum(map(_estimate_field_bytes, table.schema), F.lit(16)))
        ).first()[0]
        self.fits_in_memory = (size_bytes or 0) <= broadcast_limit(table.sparkSession)

    def attach(
        self, facts: DataFrame, how: str = "inner", like: DataFrame | None = None
    ) -> DataFrame:
        """Join this table to ``facts``; ``how`` is ``inner`` or ``left``.

        A streaming DataFrame cannot be scanned for hot keys, so pass a representative batch DataFrame as ``like``.
        """
        if self.fits_in_memory:
            return facts.join(F.broadcast(self.table), self._keys, how)

        # Cast the keys to string so both sides get the same hash even if one stores them in a wider type.
        key_hash = hash_key([column(name).cast("string") for name in self._keys])
        (boundaries,) = compute_range_boundaries(
            like if facts.isStreaming else facts, key_hash
        )
        hot_keys = find_hot_key_hashes(boundaries)
        salt_count_by_hash = F.create_map(
            *map(F.lit, itertools.chain(*hot_keys.items()))
        ).cast("map<int, int>")
        salt_count = F.when(
            key_hash.isin(list(hot_keys)), salt_count_by_hash[key_hash]
        ).otherwise(1)

        # Salt by partition ID rather than row content so that duplicate rows are also spread across tasks.
        salted_facts = facts.withColumn(
            "_salt", F.pmod(F.spark_partition_id(), salt_count)
        )
        replicated_lookup = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted_facts.join(
            replicated_lookup.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")


def broadcast_limit(spark: SparkSession) -> int:
    return max(BROADCAST_THRESHOLD_BYTES, spark._jconf.autoBroadcastJoinThreshold())


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the size in bytes of one value of ``field`` in a joined row."""
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, AtomicType):
        payload_bytes = F.lit(0)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = 8 * F.array_size(value)
    else:
        payload_bytes = 3 * F.octet_length(F.to_json(value))
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + 8
