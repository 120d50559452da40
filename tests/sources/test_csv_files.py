"""Tests that CSV exports round-trip losslessly and malformed files fail to load."""

import csv
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from slipgauge.sources.csv_files import export_csv, load_csv
from slipgauge.sources.schemas import Table
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.frames import create_df
from tests.support.tables import EDGE_CASE_TEXTS, utc_timestamp

TEXTS_TABLE = Table("texts", "first string, last string")
VALUES_TABLE = Table(
    "values", "day date, at timestamp, weight decimal(12,2), flag boolean, share double"
)
PAIRS_TABLE = Table("pairs", "id int, name string")


def round_trip(spark, output_dir, table, rows):
    original_df = create_df(spark, table.columns, rows)
    path = export_csv(original_df, output_dir)
    assert_tables_equal(load_csv(spark, output_dir, table), original_df)
    return path


def test_special_character_combinations_round_trip(spark, tmp_path):
    combinations = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('a ,"\\\n\r\t#', repeat=length)
    ]
    texts = [None, *EDGE_CASE_TEXTS, "﻿mark", "nul\0inside", *combinations]
    rows = [*zip(texts, texts, strict=True), *zip(texts, reversed(texts), strict=True)]
    path = round_trip(spark, tmp_path, TEXTS_TABLE, rows)

    parsed_rows = []
    for file in Path(path).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += [
                (record["first"], record["last"]) for record in csv.DictReader(csv_file)
            ]
    assert sorted(parsed_rows) == sorted(
        (first or "", last or "") for first, last in rows
    )


def test_typed_values_round_trip_in_non_utc_time_zone(spark, tmp_path, at_scale):
    rows = [
        (
            date(2024, 2, 29),
            utc_timestamp("2024-04-06 13:30:00.000001"),
            Decimal("9999999999.10"),
            True,
            0.667,
        ),
        (
            date(1, 1, 1),
            utc_timestamp("1969-12-31 23:59:59.999999"),
            Decimal("0.00"),
            False,
            1e-9,
        ),
        (None, None, None, None, None),
    ]
    round_trip(spark, tmp_path, VALUES_TABLE, rows)


def test_export_replaces_previous_export(spark, tmp_path):
    round_trip(spark, tmp_path, PAIRS_TABLE, [(1, "a")])
    round_trip(spark, tmp_path, PAIRS_TABLE, [(2, "b")])


def test_loads_external_csv_file(spark, tmp_path):
    file = tmp_path / "pairs.csv"
    file.write_text('id,name\n1,"a, b"\n2,\n')
    assert_rows_equal(load_csv(spark, str(file), PAIRS_TABLE), [(1, "a, b"), (2, None)])


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,title\n1,a\n", "header"),
        ("id,name\n1,a,extra\n", "MALFORMED"),
        ("id,name\n1\n", "MALFORMED"),
        ("id,name\none,a\n", "MALFORMED"),
    ],
)
def test_malformed_export_raises_on_read(spark, tmp_path, content, complaint):
    path = export_csv(create_df(spark, PAIRS_TABLE.columns, [(1, "a")]), tmp_path)
    Path(path, "damaged.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        load_csv(spark, tmp_path, PAIRS_TABLE).select("id").collect()
