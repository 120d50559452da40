"""Tests for queries without an exact SQL equivalent, checked against brute-force implementations."""

from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slipgauge.errors import ConvergenceError
from slipgauge.jobs.quality import source_profile_report
from slipgauge.operators.effects import fit_crossed_effects
from slipgauge.operators.profiling import estimated_duplication
from slipgauge.plain_sql import load_statement
from slipgauge.plans.indicators.adjustment import adjusted_position_rates
from slipgauge.plans.indicators.exploration import approx_delay_quantiles
from slipgauge.plans.quality.profiles import approx_key_profile
from slipgauge.runtime.workspace import supersede
from slipgauge.sources.schemas import CURRENT_STATE_TABLES, HISTORY, TASKS
from tests.support.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.support.folders import list_scratch_folders
from tests.support.frames import create_df, get_physical_plan
from tests.support.settings import session_settings
from tests.support.tables import generate_messy_rows, write_tables


@pytest.fixture(params=["messy", "empty"])
def source(request):
    return request.getfixturevalue(f"{request.param}_source")


def raw_rows(source, table):
    return pq.read_table(Path(source, f"{table.name}.parquet")).to_pylist()


def test_column_profile(spark, source):
    expected = []
    for table in CURRENT_STATE_TABLES:
        records = {row["id"]: row for row in raw_rows(source, table)}.values()
        created_dates = [
            row["created_date"] for row in records if row.get("created_date")
        ]
        for ordinal, field in enumerate(table.schema, start=1):
            null_count = sum(row[field.name] is None for row in records)
            null_pct = (
                int(1000 * null_count / len(records) + 0.5) / 10 if records else 0
            )
            column_stats = (
                table.name,
                field.name,
                ordinal,
                field.dataType.simpleString(),
                len(records),
                null_count,
                null_pct,
            )
            expected.append(
                (
                    *column_stats,
                    min(created_dates, default=None),
                    max(created_dates, default=None),
                )
            )
    assert_rows_equal(source_profile_report(spark, source), expected)


def test_profiles_table_with_schema_drift(spark, tmp_path):
    source = write_tables(tmp_path, {})
    pq.write_table(
        pa.table({"id": [1, 1, 2], "new column": [None, None, ""]}),
        tmp_path / "tasks_goal.parquet",
    )
    profile_df = (
        source_profile_report(spark, source)
        .where("table_name = 'tasks_goal'")
        .drop("table_name")
    )
    assert_rows_equal(
        profile_df,
        [
            ("id", 1, "bigint", 2, 0, 0, None, None),
            ("new column", 2, "string", 2, 1, 50, None, None),
        ],
    )


def test_estimated_key_counts(spark, source):
    estimates = {
        row.table_name: row for row in approx_key_profile(spark, source).collect()
    }
    for table in (*CURRENT_STATE_TABLES, HISTORY):
        keys, row = [
            row[table.key[0]] for row in raw_rows(source, table)
        ], estimates.pop(table.name)
        assert row.raw_rows == len(keys) >= row.distinct_ids
        assert row.distinct_ids == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        assert row.rows_per_id == (row.raw_rows / row.distinct_ids if keys else None)
    assert not estimates


def test_detects_duplicate_load_of_a_million_keys(spark):
    duplicated_df = spark.range(2_000_000).selectExpr("string(id div 2) AS id")
    assert estimated_duplication(
        duplicated_df, "id"
    ).first().rows_per_id == pytest.approx(2, rel=0.05)


def test_delay_quantiles_are_within_one_percent_rank_error(spark, tmp_path, at_scale):
    source = write_tables(tmp_path, {TASKS: generate_messy_rows(tasks=25_000)[TASKS]})
    delays_by_position = defaultdict(list)
    for position, delay in to_sorted_rows(
        run_sql(
            source,
            f"SELECT position_id, delay FROM ({load_statement('labelled_tasks')})",
        )
    ):
        if position is not None and delay is not None:
            delays_by_position[position].append(delay)
    estimates = approx_delay_quantiles(spark, source).collect()
    assert {row.position_id: row.tasks for row in estimates} == {
        key: len(delays) for key, delays in delays_by_position.items()
    }
    for row in estimates:
        delays = np.array(delays_by_position[row.position_id])
        for quantile, estimate in {
            0.5: row.p50_delay,
            0.9: row.p90_delay,
            0.99: row.p99_delay,
        }.items():
            assert estimate in delays
            assert (delays <= estimate).sum() >= (quantile - 0.01) * len(delays) - 1
            assert (delays < estimate).sum() <= (quantile + 0.01) * len(delays) + 1


def test_adjusted_rates_match_closed_form_ridge_solution(
    spark, messy_source, at_any_size
):
    dataset = run_sql(messy_source, load_statement("analytical_dataset")).to_pandas()
    tasks = dataset.dropna(
        subset=["calculated_overdue", "position_id", "ksi_id"]
    ).astype({"calculated_overdue": float})
    overdue = tasks["calculated_overdue"]
    baseline = overdue.groupby(tasks["department_id"], dropna=False).transform("mean")
    design = pd.get_dummies(
        tasks[["position_id", "ksi_id"]], prefix="", prefix_sep="", dtype=float
    )
    solution = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]),
        design.T @ (overdue - baseline),
    )
    effects = dict(zip(design.columns, solution, strict=True))

    rates = adjusted_position_rates(spark, messy_source).collect()
    assert sorted(row.position_id for row in rates) == sorted(set(tasks["position_id"]))
    for row in rates:
        mask = tasks["position_id"] == row.position_id
        assert row[1:4] == pytest.approx(
            (mask.sum(), overdue[mask].mean(), baseline[mask].mean())
        )
        assert row.adjusted_rate == pytest.approx(
            overdue.mean() + effects[row.position_id], abs=1e-7
        )


def test_adjusted_rates_are_empty_for_empty_input(spark, empty_source):
    assert adjusted_position_rates(spark, empty_source).isEmpty()


@pytest.fixture
def confounded_cells(spark):
    """Cells in which a dominant level is almost fully confounded with one control level, which stalls backfitting."""
    cells = [
        ("a", "x", 10**9, 2e8),
        ("a", "y", 50, -9.0),
        ("b", "x", 40, 11.0),
        ("b", "y", 7, 1.0),
        ("c", "y", 3, 2.0),
    ]
    return create_df(spark, "post string, topic string, n long, total double", cells)


def test_fit_converges_quickly_with_large_confounded_cell(confounded_cells):
    cells = confounded_cells.toPandas()
    design = pd.get_dummies(cells[["post", "topic"]], dtype=float).to_numpy()
    expected = np.linalg.solve(
        design.T * cells["n"].to_numpy() @ design + 20 * np.eye(5),
        design.T @ cells["total"],
    )
    effects_df = fit_crossed_effects(
        confounded_cells, "post", "topic", "n", "total", penalty=20, max_iterations=6
    )
    assert [effect for _, effect in to_sorted_rows(effects_df)] == pytest.approx(
        expected[:3], abs=1e-7
    )


def test_fit_cleans_up_intermediate_scratch_folders(spark, confounded_cells):
    folders_before = list_scratch_folders(spark)
    assert (
        fit_crossed_effects(
            confounded_cells, "post", "topic", "n", "total", penalty=20
        ).count()
        == 3
    )
    assert len(list_scratch_folders(spark) - folders_before) == 1


def test_fit_iterations_do_not_broadcast_with_many_cells_and_few_levels(spark):
    cells_df = spark.range(40_000).selectExpr(
        "id % 200 AS post", "id div 200 AS topic", "3 AS n", "sin(id) AS total"
    )
    plans = []

    def capture_plan(table, df):
        plans.append(get_physical_plan(df))
        return supersede(table, df)

    low_threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    with session_settings(spark, low_threshold_conf), patch(
        "slipgauge.operators.effects.supersede", capture_plan
    ):
        assert (
            fit_crossed_effects(
                cells_df, "post", "topic", "n", "total", penalty=20
            ).count()
            == 200
        )
    assert plans
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_fit_raises_when_not_converged(confounded_cells):
    with pytest.raises(ConvergenceError, match="after 1 iterations"):
        fit_crossed_effects(
            confounded_cells,
            "post",
            "topic",
            "n",
            "total",
            penalty=20,
            max_iterations=1,
        )
