"""Tests that published outputs are replaced atomically and remain intact after a failed write."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from slipgauge.errors import DataCheckError, PublicationError
from slipgauge.operators.gates import enforce_checks, check_unique
from slipgauge.sources.published import PublishedTable
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.frames import create_df


@pytest.fixture
def table(spark, tmp_path):
    return PublishedTable(spark, tmp_path / "table")


def test_reading_unpublished_table_raises(table):
    with pytest.raises(PublicationError, match="nothing has been published"):
        table.read()


def test_replace_does_not_append_rows_or_delete_files(spark, table):
    previous_df = table.replace(spark.range(3), notes={"run": 1})
    (previous_part,) = table.paths(table.current())
    unrelated_file = Path(table.folder, "notes.txt")
    unrelated_file.write_text("kept")
    table.replace(spark.range(5, 6), notes={"run": 2})
    assert_rows_equal(table.read(), [(5,)])
    assert (table.note("run"), table.unused_parts()) == (2, [previous_part])
    assert (previous_df.count(), unrelated_file.read_text()) == (3, "kept")


def test_failed_write_or_check_preserves_previous_version(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    with pytest.raises(DataCheckError):
        table.replace(
            spark.range(2).selectExpr("1L AS id"),
            check=lambda df: enforce_checks(check_unique("ids", df, "id")),
        )
    assert_rows_equal(table.read(), [(0,)])


def test_rejects_stale_commit_after_concurrent_write(spark, table):
    stale_draft = table.draft()
    table.replace(spark.range(1))
    with pytest.raises(PublicationError, match="another writer"):
        table.commit(stale_draft)


def test_partitioned_write_preserves_column_order(spark, table):
    published_df = table.replace(
        create_df(spark, "kind string, n int", [("007", 1), ("b", 2)]),
        partition_by=["kind"],
    )
    assert_rows_equal(published_df, [("007", 1), ("b", 2)])
    assert Path(*table.paths(table.current()), "kind=b").is_dir()


@pytest.mark.parametrize(
    ("size", "keeps_base"),
    [(5, False), (30_000, True)],
    ids=["small table", "large table"],
)
def test_upserts_match_reference_dict_across_compaction(spark, table, size, keeps_base):
    expected = dict(
        to_sorted_rows(
            table.replace(
                spark.range(size).selectExpr("int(id) AS id", "hash(id) AS step")
            )
        )
    )
    (base_part,), part_counts = table.current().parts, []
    for step in range(12):
        changes = [
            (key or None, step, (key + step) % 4 == 0)
            for key in {step % 3, step % 5, step}
        ]
        table.upsert(
            create_df(spark, "id int, step int, gone boolean", changes),
            ["id"],
            delete_flag="gone",
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert_rows_equal(
            table.read(),
            [(key, value) for key, value in expected.items() if value is not None],
        )
        part_counts.append(len(table.current().parts))
    assert part_counts[-1] < max(part_counts)
    assert (table.current().number, base_part in table.current().parts) == (
        13,
        keeps_base,
    )
    with pytest.raises(PublicationError, match="upserted changes"):
        table.content_path()


def test_upsert_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(PublicationError, match="columns"):
        table.upsert(spark.range(1).selectExpr("string(id) AS id"), ["id"])
