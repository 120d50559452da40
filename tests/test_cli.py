"""Tests for CLI option handling and exit codes."""

from datetime import UTC, date, datetime

import pytest

from slipgauge import cli
from slipgauge.catalog import COMMANDS
from slipgauge.plans.indicators.performance import top_positions
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import POSITIONS, TASKS
from tests.support.compare import assert_tables_equal
from tests.support.tables import write_tables


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for arguments in [[], *[[name] for name in COMMANDS]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
        assert "usage: slipgauge" in capsys.readouterr().out


def test_as_of_date_defaults_to_today():
    before = datetime.now(UTC).date()
    as_of = cli.build_parser().parse_args(["org_kpis", "--source", "tables"]).as_of
    assert before <= as_of <= datetime.now(UTC).date()


def test_job_requires_output_directory():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["reporting_run", "--source", "tables"])


def test_query_result_is_printed_and_published(spark, messy_source, tmp_path, capsys):
    options = [
        "--source",
        messy_source,
        "--output",
        str(tmp_path),
        "--as-of",
        "2026-01-01",
        "--count",
        "2",
    ]
    assert cli.main(["top_positions", *options]) == 0
    assert "position_name" in capsys.readouterr().out
    published_df = Outputs(spark, tmp_path).table("top_positions").read()
    assert_tables_equal(
        published_df, top_positions(spark, messy_source, date(2026, 1, 1), count=2)
    )


@pytest.mark.parametrize(
    ("budget", "status"), [("1", 0), ("0", cli.EXIT_CHECKS_FAILED)]
)
def test_validation_sets_exit_code(spark, tmp_path, budget, status):
    task = {
        "id": "a",
        "position_id": "post",
        "department_id": "own",
        "status": "on_hold",
        "end_date": date(2024, 1, 1),
    }
    source = write_tables(
        tmp_path, {TASKS: [task], POSITIONS: [{"id": "post", "department_id": "other"}]}
    )
    options = [
        "--source",
        source,
        "--output",
        str(tmp_path / "output"),
        "--conflict-budget",
        budget,
    ]
    assert cli.main(["validation_suite", *options]) == status


@pytest.mark.parametrize(
    ("command", "options", "message"),
    [
        ("risk_scores", [], "training needs both classes"),
        ("time_split", ["--train-share", "1"], "strictly between 0 and 1"),
        (
            "department_target_encoding",
            ["--department-key", "status"],
            "the department key must be",
        ),
        ("org_kpis", ["--source", "nowhere"], "there is no nowhere/tasks_task.parquet"),
    ],
)
def test_expected_error_is_reported_without_traceback(
    spark, empty_source, capsys, command, options, message
):
    assert (
        cli.main([command, "--source", empty_source, *options]) == cli.EXIT_JOB_FAILED
    )
    assert message in capsys.readouterr().err
