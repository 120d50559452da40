"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.operators.skew import SALT_COLUMN, HotKeys, is_broadcastable
from slipgauge.runtime.session import get_shuffle_partitions
from slipgauge.runtime.workspace import materialize, release_materialized


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    hot: HotKeys | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per ``key``. ``how`` is ``left`` or ``inner``.

    The table is broadcast if its inputs fit under the broadcast threshold. Otherwise both sides are shuffled, and
    hot keys are salted using ``spread_by``, a column that varies among rows with the same key.
    Pass ``hot`` to reuse detected hot keys, or to detect them on a DataFrame that is cheaper to compute than ``rows``.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, how)
    hot = hot or HotKeys(rows, key)
    if not hot.found:
        return rows.join(table, key, how)
    return (
        hot.split(rows, key, spread_by)
        .join(hot.replicate(table, key), [key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def resolve_foreign_key(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join`, and also set ``key`` to null in unmatched rows."""
    joined = lookup_join(
        rows, table.withColumn("_found", F.lit(True)), key, spread_by=spread_by, hot=hot
    )
    return joined.withColumn(key, F.expr(f"CASE WHEN _found THEN {key} END")).drop(
        "_found"
    )


def hint_shuffle_if_large(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, unless the inputs of ``table`` are small.

    Spark estimates a projection's size from its share of the compressed files, so it can broadcast several times
    its threshold.
    """
    return table if is_broadcastable(table) else table.hint("merge")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, *, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs :func:`lookup_join` of the same ``rows`` against any table, for iterative algorithms.

    If ``rows`` is large, it is shuffled, sorted and cached once, so each call shuffles only its lookup table. That
    table is then never broadcast, which would collect it to the driver on every call.
    """
    hot = HotKeys(rows, key)
    if is_broadcastable(rows):
        yield lambda table: lookup_join(rows, table, key, spread_by=spread_by, hot=hot)
        return
    with _prepare_join_side(hot.split(rows, key, spread_by), key, hot) as (
        cached,
        join_keys,
    ):
        yield lambda table: cached.join(
            hot.replicate(table, key).hint("merge"), join_keys, "left"
        ).drop(SALT_COLUMN)


@contextmanager
def standing_lookup(
    table: DataFrame, key: str, *, spread_by: str, hot: HotKeys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs :func:`lookup_join` of any rows, such as micro-batches, against the same ``table``.

    The table is materialized once. A large one is also shuffled, sorted and cached, so each call shuffles only its rows.
    """
    materialized = materialize(table)
    try:
        if is_broadcastable(materialized):
            yield lambda rows: lookup_join(
                rows, materialized, key, spread_by=spread_by, hot=hot
            )
        else:
            with _prepare_join_side(hot.replicate(materialized, key), key, hot) as (
                cached,
                join_keys,
            ):
                yield lambda rows: hot.split(rows, key, spread_by).join(
                    cached, join_keys, "left"
                ).drop(SALT_COLUMN)
    finally:
        release_materialized(materialized)


@contextmanager
def _prepare_join_side(
    side: DataFrame, key: str, hot: HotKeys
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Partition, sort and cache one side of a join by its join keys, and yield it with those keys."""
    join_keys = [key, SALT_COLUMN] if hot.found else [key]
    cached = (
        side.repartition(get_shuffle_partitions(side.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        # Populate the cache: Spark only uses a cached table's partitioning and sort order once it has been computed.
        cached.count()
        yield cached, join_keys
    finally:
        cached.unpersist()
