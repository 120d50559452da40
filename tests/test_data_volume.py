"""Tests that large jobs keep shuffled and written rows compact without losing information."""

import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slipgauge.defaults import AS_OF
from slipgauge.operators.profiling import profile_columns, duplication
from slipgauge.plans.dataset.assembly import build_dataset
from slipgauge.plans.features.checkpoint import build_features, get_eligible_tasks
from slipgauge.plans.quality.audit import audit_counts
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import TASKS
from slipgauge.sources.tables import FolderTables
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df
from tests.support.settings import session_settings
from tests.support.tables import utc_timestamp


def get_shuffled_columns(df):
    """Return a mapping of column name to type for each hash-partitioned exchange in the physical plan."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes, shuffle_schemas = [df._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if (
            node.nodeName() == "Exchange"
            and "hash" in node.outputPartitioning().toString()
        ):
            shuffle_schemas.append(
                {
                    field.name(): field.dataType().simpleString()
                    for field in node.schema().fields()
                }
            )
    assert shuffle_schemas
    return shuffle_schemas


@pytest.mark.parametrize("build", [build_dataset, build_features, audit_counts])
def test_ids_are_shuffled_as_binary(spark, messy_source, at_scale, build):
    shuffles = get_shuffled_columns(build(FolderTables(spark, messy_source), AS_OF))
    id_pattern = re.compile(
        "(task|major_activity|kpi|milestone|ksi|position|holder|employee)_id"
    )
    assert {
        dtype
        for columns in shuffles
        for name, dtype in columns.items()
        if id_pattern.fullmatch(name)
    } == {"binary"}


def test_audit_resolves_foreign_keys_without_shuffling_task_rows(
    spark, messy_source, at_scale
):
    for columns in get_shuffled_columns(
        audit_counts(FolderTables(spark, messy_source), AS_OF)
    ):
        assert (
            "task_id" not in columns
            or not {"position_id", "department_id", "major_activity_id"}
            & columns.keys()
        )


def test_profiling_shuffles_few_columns_and_no_strings(spark, messy_source):
    tasks_df = FolderTables(spark, messy_source).raw(TASKS)
    for profile_df in (
        duplication(tasks_df, "id"),
        profile_columns(tasks_df, "id", "created_date"),
    ):
        assert all(
            len(columns) <= 5 and "string" not in columns.values()
            for columns in get_shuffled_columns(profile_df)
        )


def test_published_random_ids_are_compressed(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("ids")
    table.replace(
        spark.range(0, 20_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    )
    (file,) = Path(table.content_path()).glob("*.parquet")
    assert pq.read_table(file).num_rows == 20_000
    assert file.stat().st_size < 0.7 * 32 * 20_000


def test_features_can_be_filtered_by_string_id(spark, messy_source):
    tables = FolderTables(spark, messy_source)
    task_id = get_eligible_tasks(tables).first().task_id
    assert_rows_equal(
        build_features(tables, where=f"task_id = '{task_id}'").select("task_id"),
        [(task_id,)],
    )


def test_row_hash_distinguishes_all_record_versions(spark, at_scale):
    # These instants have the same local time in the session time zone because daylight saving time ends between them.
    dst_timestamp = utc_timestamp("2024-04-06 13:30")
    standard_timestamp = utc_timestamp("2024-04-06 14:30")
    string_pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        ("-", None),
        (None, None),
        ("1:a", ""),
        ("", "1:a"),
    ]
    versions = [
        (1, *pair, dst_timestamp, Decimal("1.00"), 0.0) for pair in string_pairs
    ]
    versions += [
        (1, "", "", ts, None, 0.0)
        for ts in (
            dst_timestamp,
            dst_timestamp.replace(microsecond=1),
            standard_timestamp,
            None,
        )
    ]
    versions += [(1, "", "", None, Decimal("1.01"), 0.0), (1, "", "", None, None, 0.5)]
    duplicates = [(2, "", "", None, None, 0.0), (2, "", "", None, None, -0.0)]
    df = create_df(
        spark,
        "id int, a string, b string, at timestamp, weight decimal(4,2), x double",
        versions + duplicates,
    )
    assert_rows_equal(duplication(df, "id"), [(16, 2, 15, 1)])
    assert_rows_equal(duplication(df.select("id"), "id"), [(16, 2, 2, 0)])


def test_counts_nulls_across_more_than_64_columns(spark):
    df = spark.range(70).selectExpr(
        "id", *[f"if(id < {i}, NULL, 1) AS c{i}" for i in range(1, 70)]
    )
    profile_df = profile_columns(df.union(df), "id", "created")
    assert_rows_equal(
        profile_df.select("ordinal", "null_rows"), [(i + 1, i) for i in range(70)]
    )
