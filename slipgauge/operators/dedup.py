"""Deduplication to one row per key.

Duplicates are reduced before the shuffle, so a record that was loaded millions of times does not skew one task.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.functions.expressions import quoted


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame in which rows with the same ``key`` are identical.

    Streaming state holds only the keys. Spark shuffles every streaming row to the state store, with no partial
    aggregation, so each Arrow batch is deduplicated first.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def deduplicate_with_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, and add the key's row count as ``copies``."""
    deduplicated = df.groupBy(*keys).agg(
        F.first(F.struct("*")).alias("_row"), F.count("*").alias("copies")
    )
    return deduplicated.select("_row.*", "copies")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key. Also supports streaming DataFrames."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(
        *[name if name in keys else f"_row.{quoted(name)}" for name in df.columns]
    )


def deduplicate_links(
    links: DataFrame, key: str, target: str, count_as: str = "links"
) -> DataFrame:
    """Reduce a many-to-many table to the smallest ``target`` of each ``key``, and count its distinct targets.

    Links with a null on either side are ignored. The result does not depend on row order or duplicates.
    """
    pairs = (
        links.select(key, target)
        .filter(f"{key} IS NOT NULL AND {target} IS NOT NULL")
        .distinct()
    )
    return pairs.groupBy(key).agg(
        F.min(target).alias(target), F.count("*").alias(count_as)
    )
