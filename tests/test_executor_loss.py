"""Tests that results are unchanged when Spark recomputes partitions after executor loss."""

import pytest

from slipgauge.catalog import COMMANDS
from slipgauge.plain_sql import load_statement
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.failures import executors_lost


@pytest.mark.parametrize(
    "name", ["model_matrix", "task_status_periods", "stream_daily_change_activity"]
)
def test_sampled_and_stateful_plans_recover_from_executor_loss(
    spark, messy_source, at_scale, name
):
    # Spark aborts a stage after four consecutive failures, so three executor losses always stay within the limit.
    with executors_lost(spark, times=3, seconds_apart=0.7):
        assert_tables_equal(
            COMMANDS[name](spark, messy_source),
            run_sql(messy_source, load_statement(name)),
        )
