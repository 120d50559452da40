"""Tests for running totals and exact statistics across range-partitioned blocks."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slipgauge.operators.distributions import correlation, describe
from slipgauge.operators.ordered import (
    BLOCK_COL,
    assign_range_blocks,
    with_running_totals,
)
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.frames import create_df


def test_single_group_is_split_into_balanced_blocks(spark, at_scale):
    skewed_df = spark.range(9000).selectExpr("0 AS key", "1 - exp(-id / 400) AS score")
    sizes = [
        size
        for _, size in assign_range_blocks(skewed_df, ["key", "score"])
        .groupBy(BLOCK_COL)
        .count()
        .collect()
    ]
    assert len(sizes) == 3
    assert max(sizes) < 4000


def test_running_totals_match_window_function(spark, at_any_size):
    df = spark.range(500).selectExpr(
        "id", "nullif(least(id % 5, 2), 2) AS key", "id * id % 7 - 3 AS v"
    )
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "running_v": F.sum("v").over(window.orderBy(F.desc("id"))),
            "total_v": F.sum("v").over(window),
        }
    )
    assert_tables_equal(
        with_running_totals(df, ["v"], [F.desc("id")], by=["key"]), expected
    )


def test_global_running_count_has_no_gaps(spark, at_scale):
    running_count_df = with_running_totals(
        spark.range(50).withColumn("one", F.lit(1)), ["one"], [F.desc("id")]
    )
    assert_rows_equal(
        running_count_df, [(value, 1, 50 - value, 50) for value in range(50)]
    )


def test_describe_matches_numpy(spark, at_any_size):
    rng = np.random.default_rng(1)
    groups = {
        "ties": rng.integers(0, 4, 101) * 1.0,
        None: rng.normal(1e6, 1, 300),
        "pair": np.array([1.0, 4.0]),
    }
    values = [(name, float(value)) for name, group in groups.items() for value in group]
    df = create_df(
        spark, "key string, value double", [*values, ("ties", None), ("void", None)]
    )
    expected = [
        (
            name,
            len(x),
            x.mean(),
            x.std(ddof=1),
            min(x),
            max(x),
            *np.quantile(x, [0, 0.5, 0.9, 1]),
            sum(abs(x - 2) <= 1),
        )
        for name, x in groups.items()
    ]
    quantiles = {"p0": 0, "p50": 0.5, "p90": 0.9, "p100": 1}
    assert_rows_equal(
        describe(df, "value", quantiles, by=["key"], bands={"middle": (1, 3)}), expected
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], (0, None, None, None, None, None)), ([5], (1, 5.0, None, 5.0, 5.0, 5.0))],
)
def test_describe_handles_empty_and_single_row_input(spark, values, expected):
    assert_rows_equal(
        describe(
            create_df(spark, "x int", [(x,) for x in values]), "x", {"median": 0.5}
        ),
        [expected],
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 3), (2, 2), (3, 1), (None, 9)], (3, -1.0)),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], (3, None)),
        ([(1, 1)], (1, None)),
    ],
)
def test_correlation(spark, pairs, expected):
    assert_rows_equal(
        correlation(create_df(spark, "x double, y int", pairs), "x", "y"), [expected]
    )
