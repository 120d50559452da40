"""Tests that the reporting job resumes after a failure and recomputes its outputs when the inputs change."""

from datetime import date

from slipgauge.jobs.reporting import reporting_run
from slipgauge.plain_sql import load_statement
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import TASKS
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.failures import stopped_at_commit
from tests.support.tables import write_rows, write_tables


def test_run_resumes_after_repeated_commit_failures(spark, messy_source, tmp_path):
    outputs = Outputs(spark, tmp_path)
    for name in ("analytical_dataset", "position_kpis"):
        with stopped_at_commit(name):
            reporting_run(spark, messy_source, tmp_path)
        assert outputs.table(name).latest() is None

    summary = reporting_run(spark, messy_source, tmp_path).collect()
    assert len(summary) == 6
    for name, _, row_count in summary:
        expected = run_sql(messy_source, load_statement(name))
        assert_tables_equal(outputs.table(name).read(), expected)
        assert row_count == expected.num_rows
        assert outputs.table(name).current().number == 1


def test_recomputes_outputs_when_as_of_date_or_source_files_change(spark, tmp_path):
    task = {"id": "a", "status": "in_progress", "end_date": date(2024, 1, 10)}
    source = write_tables(tmp_path / "source", {TASKS: [task]})
    outputs = Outputs(spark, tmp_path / "output")

    def run_and_count_overdue(as_of):
        reporting_run(spark, source, outputs.folder, as_of)
        return outputs.table("org_kpis").read().first().overdue_tasks

    assert run_and_count_overdue(date(2024, 1, 10)) == 0
    assert run_and_count_overdue(date(2024, 1, 11)) == 1
    write_rows(
        tmp_path / "source" / f"{TASKS.name}.parquet", TASKS, [task, task | {"id": "b"}]
    )
    assert run_and_count_overdue(date(2024, 1, 11)) == 2
    assert run_and_count_overdue(date(2024, 1, 11)) == 2
    assert outputs.table("data_quality_audit").current().number == 3
