"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from slipgauge.catalog import COMMANDS
from slipgauge.defaults import AS_OF
from slipgauge.operators.skew import estimate_input_bytes
from slipgauge.plans.dataset.assembly import build_dataset
from slipgauge.plans.dataset.hierarchy import with_ancestors
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.plans.features.checkpoint import build_features, get_eligible_tasks
from slipgauge.plans.features.hindsight import with_saved_state
from slipgauge.plans.quality.audit import audit_counts
from slipgauge.sources.schemas import KSIS
from slipgauge.sources.tables import FolderTables
from tests.support.frames import get_physical_plan
from tests.support.settings import session_settings


@pytest.fixture
def plan_of(spark, messy_source):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(COMMANDS[name](spark, messy_source))


def find_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("build", [build_dataset, build_features, audit_counts])
def test_large_plans_use_only_equi_joins_and_broadcast_only_hot_keys(
    spark, messy_source, at_scale, build
):
    plan = get_physical_plan(build(FolderTables(spark, messy_source), AS_OF))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert all(
        "_hot_key" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )


def test_hierarchy_tables_over_threshold_are_not_broadcast_after_column_pruning(
    spark, messy_source
):
    tables = FolderTables(spark, messy_source)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_input_bytes(tables.raw(KSIS)) - 1
            )
        },
    ):
        plan = get_physical_plan(
            with_ancestors(get_distinct_tasks(tables), tables).filter(
                "ksi_id IS NOT NULL"
            )
        )
    assert all(
        "_hot_key" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )


@pytest.mark.parametrize(
    "name", ["department_kpis", "org_kpis", "goal_kpis", "daily_overdue_backlog"]
)
def test_indicators_scan_tasks_once_and_prune_unused_columns(plan_of, name):
    (scan,) = find_scans(plan_of(name), "tasks_task")
    assert not re.search("task_name|description|weight|created_date", scan)


@pytest.mark.parametrize(
    "name", ["completion_delay", "department_avg_delay", "approx_delay_quantiles"]
)
def test_status_filter_is_pushed_down(plan_of, name):
    (scan,) = find_scans(plan_of(name), "tasks_task")
    assert "EqualTo(status,completed)" in scan


def test_status_periods_without_skew_use_one_shuffle_and_one_sort(plan_of):
    plan = plan_of("task_status_periods")
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def find_shuffles_above_scans(plan, table):
    """Return the hash shuffles downstream of each scan of ``table``."""
    shuffles_per_scan, ancestors = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, node) for level, node in ancestors if level < depth] + [
            (depth, line)
        ]
        if find_scans(line, table):
            shuffles_per_scan.append(
                [node for _, node in ancestors if "Exchange hash" in node]
            )
    return shuffles_per_scan


def test_unskewed_history_is_shuffled_once_and_hot_keys_are_preaggregated_by_day(
    plan_of, at_scale
):
    plan = plan_of("revisions_before_prediction")
    unskewed_shuffles, hot_key_shuffles = find_shuffles_above_scans(
        plan, "tasks_task_history"
    )
    assert len(unskewed_shuffles) == 1
    assert "known_on" in hot_key_shuffles[-1]
    assert not any("first(" in line and "sum(" in line for line in plan.splitlines())


def test_saved_state_lookup_shuffles_unskewed_history_once(
    spark, messy_source, plan_of, at_scale
):
    tables = FolderTables(spark, messy_source)
    plan = get_physical_plan(with_saved_state(get_eligible_tasks(tables), tables))
    assert [
        len(shuffles)
        for shuffles in find_shuffles_above_scans(plan, "tasks_task_history")
    ] == [1]


def test_audit_scans_tasks_only_for_profile_and_one_narrow_projection(
    spark, messy_source, plan_of, at_scale
):
    plan = get_physical_plan(audit_counts(FolderTables(spark, messy_source), AS_OF))
    assert len(find_scans(plan, "tasks_task")) == 1
    assert not any(
        "description" in line for line in plan.splitlines() if "Exchange" in line
    )


def test_top_positions_avoids_global_sort(plan_of):
    plan = plan_of("top_positions")
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
