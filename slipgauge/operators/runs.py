"""Run-length encoding of an event log (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.ordered import BLOCK_COL, assign_range_blocks
from slipgauge.operators.skew import HotKeys
from slipgauge.runtime.workspace import materialize


def compute_value_runs(
    events: DataFrame, key: str, time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Return one row per run of a key's consecutive events with the same ``value_col``, using null-safe equality.

    Events are ordered by ``time_col`` and ``tiebreak_col``, and exact duplicates count once. Besides its key and
    value, each run has a 1-based ``run_no``, its start time (``began``), the next run's start time (``ended``) and
    its event count (``events``).

    Non-skewed keys take a single shuffle. Hot keys are split into time-range blocks, whose runs are then merged.
    """
    event_log = events.select(
        *aliased_exprs(key=key, time=time_col, tiebreak=tiebreak_col, value=value_col)
    )
    hot = HotKeys(event_log, "key")
    hot_events, other_events = hot.separate(event_log, "key")
    runs = _compute_runs_in_scope(other_events, ["key"])
    if hot.found:
        blocks = assign_range_blocks(hot_events.distinct(), ["key", "time", "tiebreak"])
        runs = runs.unionByName(
            _merge_block_runs(
                materialize(_compute_runs_in_scope(blocks, ["key", BLOCK_COL]))
            )
        )
    return runs.select(
        F.col("key").alias(key),
        "run_no",
        F.col("value").alias(value_col),
        "began",
        "ended",
        "events",
    )


def _compute_runs_in_scope(
    event_log: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Keep each run's first event and each partition's last event, and derive run lengths from their rank differences."""
    event_window = Window.partitionBy(*partition_cols).orderBy("time", "tiebreak")
    starts_run = (F.row_number().over(event_window) == 1) | ~F.col("value").eqNullSafe(
        F.lag("value").over(event_window)
    )
    is_last = F.lead(F.lit(False), default=True).over(event_window)
    flagged = event_log.withColumns(
        {
            "place": F.dense_rank().over(event_window),
            "starts_run": starts_run,
            "is_last": is_last,
        }
    )
    next_start = F.lead(F.expr("if(starts_run, place, place + 1)")).over(event_window)
    runs = flagged.filter("starts_run OR is_last").withColumns(
        {
            "run_no": F.row_number().over(event_window).cast("long"),
            "ended": F.lead(F.expr("if(starts_run, time, NULL)")).over(event_window),
            "events": F.coalesce(next_start - F.col("place"), F.lit(1)).cast("long"),
        }
    )
    return runs.filter("starts_run").selectExpr(
        *partition_cols, "run_no", "value", "time AS began", "ended", "events"
    )


def _merge_block_runs(block_runs: DataFrame) -> DataFrame:
    """Renumber the runs of consecutive blocks, and merge runs that span a block boundary."""
    block_summaries = block_runs.groupBy("key", BLOCK_COL).agg(
        *aliased_exprs(
            runs="max(run_no)",
            first_value="min_by(value, run_no)",
            last_value="max_by(value, run_no)",
            began="min(began)",
        )
    )
    block_window = Window.partitionBy("key").orderBy(BLOCK_COL)
    same_value = F.col("first_value").eqNullSafe(F.lag("last_value").over(block_window))
    flagged_blocks = block_summaries.withColumn(
        "carried", ((F.row_number().over(block_window) > 1) & same_value).cast("int")
    )
    offsets = flagged_blocks.select(
        "key",
        BLOCK_COL,
        (F.sum(F.expr("runs - carried")).over(block_window) - F.col("runs")).alias(
            "shift"
        ),
        F.lead("began").over(block_window).alias("next_block_began"),
    )
    partial_runs = block_runs.join(offsets, ["key", BLOCK_COL])
    return partial_runs.groupBy("key", "value", F.expr("run_no + shift AS run_no")).agg(
        *aliased_exprs(
            began="min(began)",
            events="sum(events)",
            ended=f"max_by(coalesce(ended, next_block_began), {BLOCK_COL})",
        )
    )
