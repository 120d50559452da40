"""As-of (point-in-time) joins against an event log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.ordered import BLOCK_COL, assign_range_blocks
from slipgauge.operators.skew import HotKeys

# On equal timestamps, events sort before the rows that look them up.
_SORT_COLUMNS = ("time", "is_row", "tiebreak")


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    as_of_time: Column,
    order_by: Sequence[str],
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the latest event with the same ``key`` at or before the row's ``as_of_time``.

    ``order_by`` names the event time column and an integer tiebreaker. The event's non-key columns are added, and are
    null if no event matches or if the key or ``as_of_time`` is null.

    Rows and events are unioned and sorted, which takes one shuffle and avoids a range join. Hot keys are split into
    time-range blocks, each seeded with the latest event from the preceding blocks.
    """
    time_col, tiebreak_col = order_by
    payload = F.struct(*events.drop(key).columns).alias("event")
    event_log = events.dropna(subset=key).select(
        *aliased_exprs(key=key, time=time_col, is_row="false", tiebreak=tiebreak_col),
        payload,
    )
    probe_cols = aliased_exprs(
        key=key, is_row="true", tiebreak=f"xxhash64({spread_by})", row="struct(*)"
    )
    probes = df.select(*probe_cols, as_of_time.alias("time"))

    hot = hot or HotKeys(_union_timelines(event_log, probes), "key")
    (hot_events, other_events), (hot_probes, other_probes) = hot.separate(
        event_log, "key"
    ), hot.separate(probes, "key")
    filled = _forward_fill(_union_timelines(other_events, other_probes), ["key"])
    if hot.found:
        blocks = assign_range_blocks(
            _union_timelines(hot_events.distinct(), hot_probes), ["key", *_SORT_COLUMNS]
        )
        filled = filled.union(
            _forward_fill(
                _union_timelines(blocks, _block_start_events(blocks)),
                ["key", BLOCK_COL],
            )
        )
    return filled.select("row.*", "event.*")


def _union_timelines(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _forward_fill(timeline: DataFrame, partition_cols: list[str]) -> DataFrame:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_event = F.last("event", ignorenulls=True).over(running_window)
    return (
        timeline.withColumn("event", latest_event)
        .filter("is_row")
        .select("row", "event")
    )


def _block_start_events(blocks: DataFrame) -> DataFrame:
    """Return the latest event before each block. These seed rows have a null time, so they sort first."""
    last_event = F.expr(
        "max_by(event, struct(time, tiebreak)) FILTER (WHERE NOT is_row) AS event"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_last_events = blocks.groupBy("key", BLOCK_COL).agg(last_event)
    return block_last_events.withColumn(
        "event", F.last("event", ignorenulls=True).over(preceding_window)
    )
