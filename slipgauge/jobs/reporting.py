"""Routine reporting jobs."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF
from slipgauge.jobs.quality import AUDIT_TABLE
from slipgauge.jobs.stages import publish_all, build_run_summary
from slipgauge.plans.dataset.assembly import build_dataset, check_one_row_per_task
from slipgauge.plans.dataset.organisation import get_positions_with_department
from slipgauge.plans.indicators import scorecards
from slipgauge.plans.indicators.tallies import (
    count_dataset_tasks,
    count_tasks_by_position,
)
from slipgauge.plans.quality.audit import audit_counts
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import DATASET
from slipgauge.sources.tables import Source, open_source

_log = logging.getLogger(__name__)

_KPI_BUILDERS = {
    "org_kpis": scorecards.organisation,
    "department_kpis": scorecards.departments,
    "department_avg_delay": scorecards.department_delays,
    "position_kpis": scorecards.positions,
}
_STAGE_OUTPUTS = {1: [AUDIT_TABLE], 2: [DATASET.name], 3: list(_KPI_BUILDERS)}


def performance_report(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish all KPIs at organisation, department and position level, partitioned by grain.

    Tasks are scanned and pre-aggregated once for all three grains. The report contains no employee names or IDs.
    """
    tables = open_source(spark, source)
    positions_df = get_positions_with_department(tables).select(
        "position_id", "position_name", "department_name"
    )
    report_df = scorecards.aggregate_all_grains(
        materialize(count_tasks_by_position(tables, as_of, positions_df))
    )
    return (
        Outputs(spark, output)
        .table("performance_report")
        .replace(report_df, partition_by=["grain"])
    )


def reporting_run(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the audit, the dataset and its KPIs in order, resuming where a previous run stopped.

    Each output stores the source fingerprint and as-of date it was built from, and is reused only if both still match.
    Returns each output with its stage and row count.
    """
    tables = open_source(spark, source)
    outputs = Outputs(spark, output)
    metadata = {"origin": {"source": tables.fingerprint(), "as_of": as_of.isoformat()}}

    def is_pending(name: str) -> bool:
        is_up_to_date = outputs.table(name).note("origin") == metadata["origin"]
        if is_up_to_date:
            _log.info("kept %s, which is already up to date", outputs.path(name))
        return not is_up_to_date

    dataset_table = outputs.table(DATASET.name)
    if is_pending(AUDIT_TABLE):
        outputs.table(AUDIT_TABLE).replace(audit_counts(tables, as_of), notes=metadata)
    if is_pending(DATASET.name):
        dataset_table.replace(
            build_dataset(tables, as_of),
            check=partial(check_one_row_per_task, tables=tables),
            notes=metadata,
        )
    if pending_kpis := list(filter(is_pending, _KPI_BUILDERS)):
        counts_df = materialize(count_dataset_tasks(dataset_table.read()))
        publish_all(
            outputs,
            {name: partial(_KPI_BUILDERS[name], counts_df) for name in pending_kpis},
            metadata,
        )
    return build_run_summary(outputs, _STAGE_OUTPUTS)
