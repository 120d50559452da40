"""Tests for deduplication, data quality checks, splitting, encoding and binning."""

import hashlib
from datetime import date

import pytest

from slipgauge.errors import DataCheckError
from slipgauge.operators.binning import Binning
from slipgauge.operators.dedup import (
    deduplicate_with_count,
    get_latest_per_key,
    deduplicate_links,
)
from slipgauge.operators.differences import find_changed_keys
from slipgauge.operators.encoding import TargetEncoding, one_hot_encode
from slipgauge.operators.gates import (
    check_not_null,
    enforce_checks,
    check_violations,
    check_unique,
)
from slipgauge.operators.profiling import duplication
from slipgauge.operators.splitting import compute_cutoff_date
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df
from tests.support.tables import utc_timestamp


def test_deduplication_does_not_merge_conflicting_rows(spark):
    versions = [(1, None, "b"), (1, "a", None)]
    (deduplicated_row,) = deduplicate_with_count(
        create_df(spark, "id int, x string, `odd.name` string", versions), ["id"]
    ).collect()
    assert deduplicated_row[:3] in versions
    assert deduplicated_row.copies == 2


def test_get_latest_per_key_preserves_nulls(spark):
    df = create_df(
        spark,
        "at int, id int, no int, x string",
        [(1, 7, 9, "old"), (2, 7, 1, "tied"), (2, 7, 2, None)],
    )
    assert_rows_equal(get_latest_per_key(df, ["id"], ["at", "no"]), [(2, 7, 2, None)])


def test_deduplicate_links_keeps_one_link_per_key(spark):
    links_df = create_df(
        spark,
        "ksi int, goal int",
        [(1, 7), (1, 3), (1, 3), (1, None), (None, 1), (2, None)],
    )
    assert_rows_equal(deduplicate_links(links_df, "ksi", "goal"), [(1, 3, 2)])


def test_enforce_checks_reports_all_failures(spark):
    df = create_df(spark, "id int, x int", [(1, None), (1, None), (2, 5)])
    passing_check = check_violations("budget", df, "count_if(x IS NULL)", allowed=2)
    enforce_checks(passing_check, check_not_null("ids", df, ["id"]))
    with pytest.raises(
        DataCheckError,
        match=r"^unique has 1 violations .*; complete has 2 violations \(0 allowed\)$",
    ):
        enforce_checks(
            check_unique("unique", df, "id"),
            passing_check,
            check_not_null("complete", df, ["id", "x"]),
        )


def test_cutoff_date_is_unaffected_by_floating_point_error(spark):
    dates_df = spark.range(100).selectExpr(
        "date_add(DATE '2024-01-01', int(id)) AS day"
    )
    assert int(100 * 0.29) == 28
    assert compute_cutoff_date(dates_df, "day", 0.29) == date(2024, 1, 30)


@pytest.mark.parametrize("share", [0, 1, -0.1, 1.5, float("nan")])
def test_rejects_out_of_range_split_fraction(spark, share):
    with pytest.raises(ValueError, match="strictly between"):
        compute_cutoff_date(create_df(spark, "day date", []), "day", share)


def test_target_encoding_uses_global_mean_for_null_and_unseen_categories(
    spark, at_any_size
):
    train_df = create_df(
        spark,
        "team string, y boolean",
        [*[("a", True)] * 3, (None, False), ("unlabelled", None)],
    )
    df = create_df(
        spark,
        "team string, id int",
        [("a", 1), (None, 2), ("new", 3), ("unlabelled", 4)],
    )
    encoded_df = (
        TargetEncoding.learn(train_df, "team", "y")
        .apply(df, "rate", spread_by="id")
        .drop("team")
    )
    assert_rows_equal(
        encoded_df, [(1, 1.0, False), (2, 0.75, True), (3, 0.75, True), (4, 0.75, True)]
    )


def test_one_hot_encodes_unseen_category_as_all_zeros(spark):
    df = create_df(spark, "state string", [("a",), ("b",), (None,)])
    encoded_df = df.withColumns(
        one_hot_encode("state", ["a", "b"], seen={"a"}, prefix="is_")
    )
    assert_rows_equal(encoded_df, [("a", 1, 0), ("b", 0, 0), (None, 0, 0)])


def test_bins_are_balanced_and_isolate_rare_flags_and_frequent_values(
    spark, at_any_size
):
    train_df = spark.range(100).selectExpr(
        "id AS even", "int(id > 0) AS flag", "greatest(id, 69) AS lumpy", "5 AS fixed"
    )
    binning = Binning.learn(train_df, train_df.columns, bins=4)
    assert binning.edges == {
        "even": [25, 50, 75],
        "flag": [1],
        "lumpy": [70, 80, 90],
        "fixed": [],
    }
    test_df = create_df(
        spark,
        "even double, flag int, lumpy int, fixed int",
        [(-1, 0, 69, 4), (25, 1, 1000, 6)],
    )
    assert_rows_equal(
        test_df.select(binning.numbers()), [([0, 0, 0, 0],), ([1, 1, 3, 0],)]
    )


def test_binning_assigns_remaining_bins_to_long_tail(spark):
    df = spark.range(20_000).selectExpr("if(id < 19000, id % 3, id) AS days")
    edges = Binning.learn(df, ["days"], bins=32).edges["days"]
    assert (len(edges), edges[:3]) == (31, [1, 2, 19_000])


def test_duplication_distinguishes_long_string_from_suffixed_copy_and_own_hash(spark):
    text = "long " * 5000
    versions = [
        text,
        text,
        f"{text}.",
        hashlib.sha256(text.encode()).hexdigest(),
        "",
        None,
    ]
    assert_rows_equal(
        duplication(
            create_df(spark, "id int, text string", [(1, value) for value in versions]),
            "id",
        ),
        [(6, 1, 5, 1)],
    )


def test_find_changed_keys_detects_microsecond_column_swap_and_empty_string_changes(
    spark,
):
    schema = "id int, a string, b string, at timestamp"
    noon = utc_timestamp("2024-01-01 12:00")
    before = [
        (1, "x", None, noon),
        (2, "x", None, noon),
        (3, "x", None, noon),
        (4, "x", None, noon),
        (5, "", "", noon),
    ]
    after = [
        before[0],
        (2, None, "x", noon),
        (3, "x", "", noon),
        (4, "x", None, noon.replace(microsecond=1)),
    ]
    changes_df = find_changed_keys(
        create_df(spark, schema, before),
        create_df(spark, schema, [*after, (6, None, None, None)]),
        "id",
    )
    assert_rows_equal(
        changes_df,
        [
            (2, "updated"),
            (3, "updated"),
            (4, "updated"),
            (5, "deleted"),
            (6, "inserted"),
        ],
    )
