"""Utilities for selecting, sampling and repartitioning operator inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.operators.skew import estimate_input_bytes

_MIN_BYTES_PER_TASK = 256 << 10
_ROW_GROUP_BYTES = 128 << 20
_MIN_SAMPLE_FRACTION = 0.001


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return repartition_small_input(
        docs.select(
            F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid colliding with a column of ``df``."""
    return (
        unique_column_name(df, f"{name}_")
        if name.lower() in map(str.lower, df.columns)
        else name
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files with too few row groups to use all cores. Otherwise a no-op."""
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_BYTES_PER_TASK,
    )
    if (
        input_bytes >= num_partitions * _ROW_GROUP_BYTES
        or 2 * len(df.inputFiles()) > num_partitions
    ):
        return df
    return df.repartition(num_partitions)


def sample_by_bytes(df: DataFrame, target_bytes: int) -> DataFrame:
    """Randomly sample about ``target_bytes`` of the input files, with a minimum sampling fraction of 0.1%."""
    return df.sample(
        min(
            1.0,
            max(_MIN_SAMPLE_FRACTION, target_bytes / max(estimate_input_bytes(df), 1)),
        ),
        seed=0,
    )


def frequent_key_filter(
    counts: DataFrame, key_col: str, count_col: str, row_bytes: Column, max_bytes: int
) -> Column:
    """Build a predicate that selects the most frequent keys that fit within ``max_bytes``.

    The threshold comes from a frequency histogram of at most 4,096 bins, with ties broken by a hash of the key.
    """
    level = F.floor(4 * F.log2(count_col)) * 16 + F.pmod(F.xxhash64(key_col), F.lit(16))
    histogram = (
        counts.groupBy(level.alias("level"))
        .agg(F.sum(row_bytes).alias("bytes"))
        .collect()
    )
    for row in sorted(histogram, reverse=True):
        max_bytes -= row.bytes
        if max_bytes < 0:
            return level > row.level
    return F.lit(True)
