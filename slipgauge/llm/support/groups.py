"""Utilities for processing row groups in Arrow tasks, from tiny groups to those too large for a single task."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.llm.support.texts import find_run_starts
from slipgauge.operators.joins import lookup_join
from slipgauge.operators.skew import HotKeys
from slipgauge.runtime.session import get_shuffle_partitions
from slipgauge.runtime.workspace import materialize

TILE_COLUMNS = ("bucket", "first_slice", "second_slice")

_MIN_SLICE_ROWS = 128


def assign_tiles(df: DataFrame, max_slice_rows: int) -> DataFrame:
    """Assign rows with ``bucket`` and ``id`` columns to bounded tiles for pairwise comparison within each bucket.

    A bucket larger than ``max_slice_rows`` or the average partition size is split into slices by hashing the id. Each
    pair of slices, including a slice paired with itself, forms a tile keyed by :data:`TILE_COLUMNS`. A row is
    replicated to every tile that includes its slice, and ``in_second`` indicates which of the two slices it is in.
    Single-row buckets have no pairs to compare and are dropped.
    """
    bucket_sizes = materialize(df.groupBy("bucket").count().filter("count > 1"))
    total_rows = bucket_sizes.agg(F.sum("count")).first()[0] or 0
    rows_per_slice = min(
        max_slice_rows,
        max(_MIN_SLICE_ROWS, total_rows // get_shuffle_partitions(df.sparkSession)),
    )
    slice_counts = bucket_sizes.select(
        "bucket", F.ceil(F.col("count") / rows_per_slice).alias("slices")
    )
    hot_keys = HotKeys(bucket_sizes, "bucket", weight="count")
    joined = lookup_join(
        df, slice_counts, "bucket", spread_by="id", hot=hot_keys, how="inner"
    )
    replicated = joined.selectExpr(
        "*",
        "pmod(xxhash64(id), slices) AS own",
        "explode(sequence(0L, slices - 1)) AS other",
    )
    return replicated.selectExpr(
        *df.columns,
        "least(own, other) AS first_slice",
        "greatest(own, other) AS second_slice",
        "own > other AS in_second",
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. A batch may contain many small groups."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(*[batch[key].to_numpy() for key in keys])[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending.clear()
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
