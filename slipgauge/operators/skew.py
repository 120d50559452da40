"""Hot key detection and salting for skewed joins and windows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which a deduplicated
table does not, and it never splits a window partition. The operators therefore salt hot keys explicitly.
"""

import threading
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.runtime.session import get_shuffle_partitions
from slipgauge.runtime.workspace import materialize

SALT_COLUMN = "_slice"

_SALTS_PER_PARTITION = 4
_SAMPLED_BYTES_PER_PARTITION = 1 << 20
_MIN_SAMPLE_FRACTION = 0.001


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from plan statistics. An input of unknown size counts as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether all the inputs of ``rows`` together fit under ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(rows) <= threshold


class HotKeys:
    """Detects and salts key values, including null, that would fill over a quarter of an average shuffle partition.

    Detection runs lazily on a sample and is skipped for small tables. It only affects partitioning and never changes
    a result, so it can run on a cheaper table with a similar key distribution, or on a pre-aggregated table whose
    ``weight`` column holds the number of rows that each row represents.
    """

    def __init__(self, rows: DataFrame, key: str, weight: str | None = None):
        self._rows = rows
        self._key = key
        self._weight = weight
        self._measuring = threading.Lock()

    @property
    def _slices(self) -> DataFrame | None:
        # Both sides of a join must use the same sample, even when plans are built concurrently.
        with self._measuring:
            return self._measurement

    @cached_property
    def _measurement(self) -> DataFrame | None:
        """Return each hot key with its number of salt buckets, or None if there are no hot keys.

        By definition there are fewer than four hot keys per shuffle partition, which bounds the broadcast size.
        """
        if is_broadcastable(self._rows):
            return None
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        keys = self._rows.selectExpr(
            f"{self._key} AS _hot_key", f"{self._weight or 1} AS weight"
        )
        if not self._weight:
            sample_fraction = (
                num_partitions
                * _SAMPLED_BYTES_PER_PARTITION
                / max(estimate_input_bytes(self._rows), 1)
            )
            keys = keys.sample(
                min(1.0, max(sample_fraction, _MIN_SAMPLE_FRACTION)), seed=0
            )
        key_counts = keys.groupBy("_hot_key").agg(F.sum("weight").alias("weight"))
        key_fraction = F.col("weight") / key_counts.agg(F.sum("weight")).scalar()
        num_salts = F.ceil(key_fraction * num_partitions * _SALTS_PER_PARTITION).alias(
            "_slices"
        )
        hot_keys = materialize(
            key_counts.select("_hot_key", num_salts)
            .filter("_slices > 1")
            .hint("rebalance")
        )
        return None if hot_keys.isEmpty() else F.broadcast(hot_keys)

    @property
    def found(self) -> bool:
        """Whether any hot keys were detected."""
        return self._slices is not None

    def split(self, rows: DataFrame, key: str, spread_by: str) -> DataFrame:
        """Add :data:`SALT_COLUMN`, derived from the hash of ``spread_by`` for hot keys and 0 for all other keys.

        Unlike a random salt, a hash sends a row to the same partition when a failed Spark task is retried.
        """
        return self._with_slice(
            rows, key, f"pmod(xxhash64({spread_by}), coalesce(_slices, 1))"
        )

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Add :data:`SALT_COLUMN`, replicating the rows of each hot key once per salt bucket."""
        return self._with_slice(
            df, key, "explode(sequence(0L, coalesce(_slices, 1) - 1))"
        )

    def separate(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows with hot keys and the remaining rows as two DataFrames."""
        if not self.found:
            return rows.filter("false"), rows
        is_hot = F.expr(f"{key} <=> _hot_key")
        return rows.join(self._slices, is_hot, "left_semi"), rows.join(
            self._slices, is_hot, "left_anti"
        )

    def _with_slice(self, rows: DataFrame, key: str, salt_expr: str) -> DataFrame:
        if not self.found:
            return rows.withColumn(SALT_COLUMN, F.lit(0))
        joined = rows.join(self._slices, F.expr(f"{key} <=> _hot_key"), "left")
        return joined.withColumn(SALT_COLUMN, F.expr(salt_expr)).drop(
            "_hot_key", "_slices"
        )
