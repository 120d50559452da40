"""Assembly and validation of the task dataset."""

from datetime import date

from pyspark.sql import DataFrame

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.keys import pack_keys, unpack_keys
from slipgauge.operators.gates import enforce_checks, check_violations
from slipgauge.plans.dataset.children import with_revision_count, with_subtask_progress
from slipgauge.plans.dataset.hierarchy import (
    LEVELS,
    select_reporting_goals,
    with_ancestors,
)
from slipgauge.plans.dataset.organisation import with_organisation
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.sources.schemas import DATASET, SOURCE_TABLES, TASKS
from slipgauge.sources.tables import SourceTables


def build_dataset(
    tables: SourceTables, as_of: date, goals: DataFrame | None = None
) -> DataFrame:
    """Build one row per task with its hierarchy, organisation, child counts and calculated overdue label.

    ``goals`` overrides the default KSI-to-goal mapping. The child aggregates are joined first, while the tasks are
    still partitioned by id from deduplication. Ids stay packed until after the last join.
    """
    tables = tables.packed
    tables.open(*SOURCE_TABLES)
    tasks = with_revision_count(
        with_subtask_progress(get_distinct_tasks(tables, as_of), tables), tables
    )
    goals = (
        select_reporting_goals(tables)
        if goals is None
        else tables.joinable(goals, "ksi_id")
    )
    dataset = with_ancestors(
        with_organisation(tasks, tables), tables, goals
    ).selectExpr(*DATASET.schema.names)
    return unpack_keys(
        dataset,
        "task_id",
        *[level.key for level in LEVELS],
        "position_id",
        "employee_id"
    )


def check_one_row_per_task(dataset: DataFrame, tables: SourceTables) -> None:
    """Raise unless ``dataset`` contains every source task exactly once and no other rows."""
    actual = dataset.selectExpr("task_id", "1 AS found", "0 AS expected")
    expected = tables.raw(TASKS).selectExpr(
        "id AS task_id", "0 AS found", "1 AS expected"
    )
    unioned = pack_keys(actual.unionByName(expected), "task_id")
    count_diffs = unioned.groupBy("task_id").agg(
        *aliased_exprs(surplus="sum(found) - max(expected)")
    )
    enforce_checks(
        check_violations("one_row_per_task", count_diffs, "count_if(surplus != 0)")
    )
