"""Tests that many-to-one joins return the same rows at any scale and spread skewed keys across partitions."""

import pytest
from pyspark.sql import functions as F

from slipgauge.operators.joins import (
    lookup_join,
    repeated_lookup,
    resolve_foreign_key,
    standing_lookup,
)
from slipgauge.operators.skew import HotKeys, is_broadcastable
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.frames import create_df, get_physical_plan
from tests.support.settings import session_settings

NUM_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where key 0 and the null key each account for a third of the rows."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "-id AS value")


def test_lookup_join_matches_left_join(facts, table, at_any_size):
    assert_tables_equal(
        lookup_join(facts, table, "key", spread_by="id"),
        facts.join(table, "key", "left"),
    )


def test_small_table_is_broadcast(facts, table):
    assert is_broadcastable(table)
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(facts, table, "key", spread_by="id")
    )


def test_filtered_large_table_is_not_broadcastable(spark):
    assert not is_broadcastable(spark.range(10**9).filter("id % 2 = 0"))


def test_hot_and_null_keys_are_partitioned_evenly(spark, facts, table, at_scale):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        sizes = (
            lookup_join(facts, table, "key", spread_by="id")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in sizes) < 2.5 * NUM_ROWS / 20


def test_incorrect_hot_keys_do_not_change_result(spark, facts, table, at_scale):
    wrong_hot_keys = HotKeys(spark.range(100).selectExpr("4L AS key"), "key")
    assert wrong_hot_keys.found
    assert_tables_equal(
        lookup_join(facts, table, "key", spread_by="id", hot=wrong_hot_keys),
        facts.join(table, "key", "left"),
    )


def test_uniform_distribution_has_no_hot_keys(table, at_scale):
    assert not HotKeys(table, "key").found


def test_detects_hot_keys_from_aggregated_counts(facts, at_scale):
    hot_df, remaining_df = HotKeys(
        facts.groupBy("key").count(), "key", weight="count"
    ).separate(facts, "key")
    assert_rows_equal(hot_df.select("key").distinct(), [(0,), (None,)])
    assert remaining_df.count() == NUM_ROWS // 3


def test_resolve_foreign_key_sets_orphaned_keys_to_null(spark, table, at_any_size):
    df = create_df(spark, "id int, key long", [(1, 2), (2, 3), (3, None)])
    resolved_df = resolve_foreign_key(df, table, "key", spread_by="id").select(
        "id", "key", "value"
    )
    assert_rows_equal(resolved_df, [(1, 2, -2), (2, None, None), (3, None, None)])


def test_repeated_lookup_joins_each_lookup_table(facts, table, at_any_size):
    with repeated_lookup(facts, "key", spread_by="id") as join_lookup:
        for lookup_df in (table, table.filter("key > 0")):
            assert_tables_equal(
                join_lookup(lookup_df), facts.join(lookup_df, "key", "left")
            )


@pytest.mark.parametrize("measured", ["key", "id"], ids=["hot keys", "no hot keys"])
def test_standing_lookup_is_reusable_across_batches(
    facts, table, at_any_size, measured
):
    with standing_lookup(
        table, "key", spread_by="id", hot=HotKeys(facts, measured)
    ) as join_batch:
        for batch_df in (facts, facts.filter("id < 9")):
            assert_tables_equal(
                join_batch(batch_df), batch_df.join(table, "key", "left")
            )
