"""Helpers for publishing outputs concurrently and summarising a run."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.operators.frames import union_all
from slipgauge.runtime.session import map_concurrently
from slipgauge.sources.published import Outputs

TableBuilders = Mapping[str, Callable[[], DataFrame]]


def publish_all(
    outputs: Outputs, builders: TableBuilders, notes: Mapping[str, object] | None = None
) -> None:
    """Build and publish independent tables concurrently, each named after its key in ``builders``."""
    map_concurrently(
        outputs.spark,
        lambda name: outputs.table(name).replace(builders[name](), notes=notes),
        builders,
    )


def build_run_summary(
    outputs: Outputs, tables_by_stage: Mapping[int | str, Iterable[str]]
) -> DataFrame:
    """Return one row per output table, with its stage and published row count."""
    return union_all(
        outputs.table(name)
        .read()
        .agg(
            F.lit(name).alias("output_name"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
        )
        for stage, table_names in tables_by_stage.items()
        for name in table_names
    )
