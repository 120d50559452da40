"""Tests that every streaming query converges to the batch result, regardless of arrival order or restarts."""

import re
from collections.abc import Callable
from datetime import date
from pathlib import Path
from typing import NamedTuple

import pytest

from slipgauge.errors import PublicationError
from slipgauge.model.risk import Boosting
from slipgauge.model.training import train_risk_model
from slipgauge.plain_sql import load_statement
from slipgauge.plans.features.checkpoint import feature_table
from slipgauge.plans.indicators.performance import department_kpis
from slipgauge.sources import published
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import HISTORY, SUBTASKS, TASKS, Table
from slipgauge.sources.tables import FolderTables, read_stream
from slipgauge.streaming import history, scoring, tasks
from tests.support.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.support.failures import stopped_at_commit
from tests.support.tables import utc_timestamp, generate_messy_rows, write_rows

pytestmark = pytest.mark.usefixtures("at_scale")


class StreamCase(NamedTuple):
    table: Table
    maintain: Callable
    needs_tables: bool
    output: str
    expected: str


STREAM_CASES = [
    StreamCase(
        TASKS,
        tasks.maintain_department_indicators,
        True,
        tasks.DEPARTMENT_INDICATORS,
        "department_kpis",
    ),
    StreamCase(
        SUBTASKS,
        tasks.maintain_subtask_progress,
        False,
        tasks.SUBTASK_PROGRESS,
        "stream_subtask_rollup",
    ),
    StreamCase(
        HISTORY,
        history.maintain_revision_counts,
        True,
        history.REVISION_COUNTS,
        "stream_revision_counts",
    ),
    StreamCase(
        HISTORY,
        history.maintain_current_tasks,
        False,
        history.CURRENT_TASKS,
        "stream_task_current_state",
    ),
    StreamCase(
        HISTORY,
        history.maintain_change_activity,
        False,
        history.CHANGE_ACTIVITY,
        "stream_daily_change_activity",
    ),
]


class StreamInputFolder:
    """Input folder for a file stream that reads one file per micro-batch."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / "inbox"
        self.table = table
        self.files = 0

    def deliver(self, rows):
        self.files += 1
        temp_path = self.folder / "_arriving"
        write_rows(temp_path, self.table, rows)
        temp_path.rename(self.folder / f"{self.files}.parquet")

    def stream(self):
        return read_stream(self.spark, str(self.folder), self.table, files_per_batch=1)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path / "output")


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.output)
def test_out_of_order_batches_with_failures_before_and_after_commit(
    spark, messy_source, tmp_path, outputs, stream
):
    input_folder = StreamInputFolder(spark, tmp_path, stream.table)
    rows = generate_messy_rows()[stream.table]
    static_args = [FolderTables(spark, messy_source)] if stream.needs_tables else []

    def run_stream():
        stream.maintain(input_folder.stream(), *static_args, outputs).awaitTermination()

    input_folder.deliver(rows[0::3])
    with stopped_at_commit(stream.output, after=True):
        run_stream()
    run_stream()
    input_folder.deliver(rows[1::3])
    with stopped_at_commit(stream.output):
        run_stream()
    input_folder.deliver([])
    input_folder.deliver(rows[2::3])
    run_stream()
    assert_tables_equal(
        outputs.table(stream.output).read(),
        run_sql(messy_source, load_statement(stream.expected)),
    )


def test_intake_deduplicates_tasks_and_preserves_values_across_restarts(
    spark, messy_source, tmp_path, outputs
):
    input_folder = StreamInputFolder(spark, tmp_path, TASKS)
    rows = generate_messy_rows()[TASKS]
    for batch in (rows[::2], rows[1::2], rows[:50]):
        input_folder.deliver(batch)
        tasks.maintain_intake(input_folder.stream(), outputs).awaitTermination()
    intake_df = tasks.read_intake(outputs)
    assert_tables_equal(
        intake_df.select(*TASKS.schema.names),
        FolderTables(spark, messy_source).records(TASKS),
    )
    routing_df = intake_df.selectExpr(
        "id AS task_id", "destination", "reason", "calculated_overdue"
    )
    assert_tables_equal(
        routing_df, run_sql(messy_source, load_statement("stream_task_intake"))
    )
    partitions = {
        path.name for path in Path(outputs.path(tasks.INTAKE)).glob("destination=*")
    }
    assert partitions == {"destination=accepted", "destination=quarantine"}


def save(history_id, day, kind):
    timestamp = utc_timestamp(f"2024-01-{day:02d}")
    return {
        "history_id": history_id,
        "history_relation_id": "task",
        "history_date": timestamp,
        "history_type": kind,
    }


def test_only_newer_revision_restores_deleted_task_in_running_stream(
    spark, tmp_path, outputs
):
    input_folder = StreamInputFolder(spark, tmp_path, HISTORY)
    input_folder.deliver([])
    query = history.maintain_current_tasks(
        input_folder.stream(), outputs, interval="100 milliseconds"
    )
    steps = [
        (save(1, 1, "~"), [(1,)]),
        (save(2, 5, "-"), []),
        (save(3, 3, "~"), []),
        (save(4, 5, "+"), [(4,)]),
    ]
    try:
        for revision, expected in steps:
            input_folder.deliver([revision])
            query.processAllAvailable()
            assert_rows_equal(
                outputs.table(history.CURRENT_TASKS).read().select("history_id"),
                expected,
            )
        assert any(
            name.startswith("rocksdb")
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
    finally:
        query.stop()


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    spark, tmp_path, outputs
):
    input_folder = StreamInputFolder(spark, tmp_path, SUBTASKS)
    input_folder.deliver(
        [{"id": "flood", "task_id": "task"}] * 50_000
        + [{"id": "other", "task_id": "task"}]
    )
    query = tasks.maintain_subtask_progress(input_folder.stream(), outputs)
    query.awaitTermination()
    (dedupe_operator,) = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert_rows_equal(outputs.table(tasks.SUBTASK_PROGRESS).read(), [("task", 2, 0, 0)])


@pytest.mark.parametrize(
    ("stream", "written"),
    [
        *zip(
            STREAM_CASES[::2],
            [tasks.DEPARTMENT_COUNTS, history.REVISION_COUNTS, history.CHANGE_ACTIVITY],
            strict=True,
        )
    ],
    ids=["departments", "revisions", "activity"],
)
def test_small_batch_after_backlog_is_processed_incrementally(
    spark, messy_source, tmp_path, outputs, stream, written
):
    input_folder = StreamInputFolder(spark, tmp_path, stream.table)
    backlog = generate_messy_rows()[stream.table]
    input_folder.deliver(backlog)
    input_folder.deliver(
        [backlog[0] | {"id": "new", "history_id": -1, "history_relation_id": "task-0"}]
    )
    query = stream.maintain(
        input_folder.stream(),
        *[FolderTables(spark, messy_source)][: stream.needs_tables],
        outputs,
    )
    query.awaitTermination()

    plan = query._jsq.explainInternal(False)
    assert Path(messy_source).name not in plan
    if stream.needs_tables:
        assert re.search(
            r"SortMergeJoin.*\n(.*:.*\n)+? *\+- (\S+ Filter.*\n *\+- )?InMemoryTableScan",
            plan,
        )
    assert max(state.numRowsUpdated for state in query.lastProgress.stateOperators) <= 2
    table = outputs.table(written)
    assert (
        spark.read.parquet(table.paths(table.current())[-1]).count()
        == 1
        < table.read().count()
    )


def test_department_indicators_use_as_of_date_of_each_run(
    spark, messy_source, tmp_path, outputs
):
    input_folder = StreamInputFolder(spark, tmp_path, TASKS)
    rows = generate_messy_rows()[TASKS]
    tables = FolderTables(spark, messy_source)
    input_folder.deliver(rows[::2])
    tasks.maintain_department_indicators(
        input_folder.stream(), tables, outputs, date(2025, 9, 1)
    ).awaitTermination()
    input_folder.deliver(rows[1::2])
    for as_of in (date(2026, 3, 1), date(2026, 8, 1)):
        tasks.maintain_department_indicators(
            input_folder.stream(), tables, outputs, as_of
        ).awaitTermination()
        assert_tables_equal(
            outputs.table(tasks.DEPARTMENT_INDICATORS).read(),
            department_kpis(spark, tables, as_of),
        )


def test_long_stream_prunes_own_parts_and_retains_those_of_previous_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "_MAX_CHANGE_PARTS", 1)
    input_folder = StreamInputFolder(spark, tmp_path, HISTORY)
    outputs = Outputs(spark, tmp_path / "output", kept_versions=2)
    table = outputs.table(history.CURRENT_TASKS)

    def run_and_list_parts(days: range) -> set[Path]:
        for day in days:
            input_folder.deliver([save(day, day, "~")])
        history.maintain_current_tasks(
            input_folder.stream(), outputs
        ).awaitTermination()
        return set(Path(table.folder).glob("part-*"))

    parts_before = run_and_list_parts(range(1, 2))
    parts_after = run_and_list_parts(range(2, 10))
    assert parts_before < parts_after
    assert len(parts_after - parts_before) <= 3
    assert_rows_equal(table.read().select("history_id"), [(9,)])


def test_refuses_to_increment_counts_written_by_another_stream(
    spark, empty_source, tmp_path, outputs
):
    input_folder = StreamInputFolder(spark, tmp_path, HISTORY)
    input_folder.deliver([save(1, 1, "+")])
    outputs.table(history.REVISION_COUNTS).replace(
        spark.range(1), notes={"batch_id": 7}
    )
    with pytest.raises(Exception, match=PublicationError.__name__):
        history.maintain_revision_counts(
            input_folder.stream(), FolderTables(spark, empty_source), outputs
        ).awaitTermination()


def test_streaming_scores_match_batch_scores_without_duplicate_alerts(
    spark, messy_source, tmp_path, outputs
):
    features_df = feature_table(spark, messy_source)
    model = train_risk_model(features_df, Boosting(trees=3)).model
    input_path = str(tmp_path / "inbox")
    model.save(spark, tmp_path / "model")

    features_df.filter("hash(task_id) > 0").write.parquet(input_path)
    with stopped_at_commit(scoring.ALERTS, after=True):
        scoring.stream_checkpoint_scores(
            spark, input_path, tmp_path / "model", outputs.folder
        )
    features_df.write.mode("append").parquet(input_path)
    streamed_df = scoring.stream_checkpoint_scores(
        spark, input_path, tmp_path / "model", outputs.folder
    )

    expected_df = model.score(features_df).select(
        "task_id", "prediction_date", "started_late_cat", "predicted_proba"
    )
    assert_tables_equal(
        streamed_df, expected_df.selectExpr("*", "predicted_proba >= 0.4D AS flagged")
    )
    assert_tables_equal(
        outputs.table(scoring.ALERTS).read(),
        expected_df.filter("predicted_proba >= 0.4D"),
    )
