"""Tests that key packing is compact for UUIDs and lossless for any string."""

from slipgauge.functions.keys import pack_keys, unpack_keys
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.frames import create_df
from tests.support.tables import EDGE_CASE_TEXTS

# Synthetic test IDs. The bytes of the UUID decode to the string below it.
UUID = "61626364-6566-6768-696a-6b6c6d6e6f70"
UUID_BYTES_AS_TEXT = "abcdefghijklmnop"


def test_uuid_packs_to_sixteen_bytes(spark):
    assert_rows_equal(
        pack_keys(create_df(spark, "id string", [(UUID,)]), "id").selectExpr(
            "length(id)"
        ),
        [(16,)],
    )


def test_packed_ids_round_trip_without_collisions(spark):
    uuid_variants = [
        UUID.upper(),
        f"{UUID}\n",
        f" {UUID}",
        UUID.replace("-", ""),
        UUID[:-1],
        f"{UUID[:-1]}g",
    ]
    byte_variants = [
        UUID_BYTES_AS_TEXT,
        UUID_BYTES_AS_TEXT[1:],
        f"\0{UUID_BYTES_AS_TEXT}",
        f"\0{UUID_BYTES_AS_TEXT[1:]}",
        "é" * 8,
    ]
    ids = {
        None,
        "",
        UUID,
        "00000000-0000-0000-0000-000000000000",
        *uuid_variants,
        *byte_variants,
        *EDGE_CASE_TEXTS,
    }
    df = create_df(spark, "id string", [(key,) for key in ids])
    packed_df = pack_keys(df, "id").distinct()
    assert packed_df.count() == len(ids)
    assert_tables_equal(unpack_keys(packed_df, "id"), df)


def test_packs_only_specified_string_columns(spark):
    df = create_df(spark, "id int, name string", [(1, UUID)])
    assert_tables_equal(pack_keys(df, "id"), df)
