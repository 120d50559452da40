"""Tests for validation and incremental refresh of the published dataset."""

from datetime import date

import pytest

from slipgauge.errors import DataCheckError
from slipgauge.jobs.dataset import analytical_dataset, refresh_dataset
from slipgauge.plans.dataset.assembly import build_dataset, check_one_row_per_task
from slipgauge.sources import schemas
from slipgauge.sources.published import Outputs
from slipgauge.sources.tables import FolderTables
from tests.support.compare import assert_rows_equal, assert_tables_equal, to_sorted_rows
from tests.support.failures import stopped_at_commit
from tests.support.frames import create_df
from tests.support.tables import write_tables

EARLIER = date(2024, 1, 1)
LATER = date(2024, 2, 1)
HIERARCHY = {
    schemas.ACTIVITIES: [{"id": "activity", "kpi_id": "kpi"}],
    schemas.KPIS: [{"id": "kpi", "milestone_id": "milestone"}],
    schemas.MILESTONES: [{"id": "milestone", "ksi_id": "ksi"}],
    schemas.KSIS: [{"id": "ksi"}],
    schemas.GOALS: [{"id": "goal-1"}, {"id": "goal-2"}],
}
UNCHANGED_TASKS = [
    {"id": "same", "major_activity_id": "activity"},
    {"id": "fell due", "status": "in_progress", "end_date": date(2024, 1, 15)},
    {"id": "got a child"},
]
TABLES_BEFORE = {
    **HIERARCHY,
    schemas.TASKS: [
        *UNCHANGED_TASKS,
        {"id": "renamed", "task_name": ""},
        {"id": "removed"},
    ],
    schemas.KSI_GOALS: [{"ksi_id": "ksi", "goal_id": "goal-2"}],
}
TABLES_AFTER = {
    **HIERARCHY,
    schemas.TASKS: [
        *UNCHANGED_TASKS,
        {"id": "renamed"},
        *2 * [{"id": "new", "major_activity_id": "activity"}],
    ],
    schemas.KSI_GOALS: [
        {"ksi_id": "ksi", "goal_id": goal_id} for goal_id in ("goal-1", "goal-2")
    ],
    schemas.SUBTASKS: [{"id": "child", "task_id": "got a child"}],
}


@pytest.mark.parametrize(
    "ids",
    ["a", "aab", "aa", "abc"],
    ids=["lost", "doubled", "lost and doubled", "foreign"],
)
def test_check_rejects_missing_duplicate_or_unknown_tasks(spark, tmp_path, ids):
    tables = FolderTables(
        spark,
        write_tables(tmp_path, {schemas.TASKS: [{"id": task_id} for task_id in "abb"]}),
    )
    with pytest.raises(DataCheckError, match="one_row_per_task"):
        check_one_row_per_task(
            create_df(spark, "task_id string", [(task_id,) for task_id in ids]), tables
        )


def test_refresh_recovers_from_failed_commit_and_writes_only_changed_rows(
    spark, tmp_path
):
    old_source = write_tables(tmp_path / "before", TABLES_BEFORE)
    new_source = write_tables(tmp_path / "after", TABLES_AFTER)
    outputs = Outputs(spark, tmp_path / "output")
    table = outputs.table(schemas.DATASET.name)
    initial_rows = to_sorted_rows(
        analytical_dataset(spark, old_source, outputs.folder, EARLIER)
    )

    with stopped_at_commit(schemas.DATASET.name):
        refresh_dataset(spark, new_source, outputs.folder, LATER)
    assert_rows_equal(table.read(), initial_rows)

    change_kinds = dict(
        refresh_dataset(spark, new_source, outputs.folder, LATER)
        .select("task_id", "change_kind")
        .collect()
    )
    expected_updates = dict.fromkeys(["fell due", "got a child", "renamed"], "updated")
    assert change_kinds == {"same": "unchanged", "new": "inserted", **expected_updates}
    assert_tables_equal(
        table.read().drop("goal_id"),
        build_dataset(FolderTables(spark, new_source), LATER).drop("goal_id"),
    )
    assert_rows_equal(
        table.read().select("task_id", "goal_id").dropna(),
        [("new", "goal-2"), ("same", "goal-2")],
    )
    written_df = spark.read.parquet(table.paths(table.current())[-1]).select("task_id")
    assert_rows_equal(
        written_df, [(task_id,) for task_id in ("new", "removed", *expected_updates)]
    )

    refreshed_version = table.current()
    rerun_df = refresh_dataset(spark, new_source, outputs.folder, LATER)
    assert_rows_equal(rerun_df.select("change_kind").distinct(), [("unchanged",)])
    assert table.current() == refreshed_version
