"""Test the utilities shared by the corpus operators."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from slipgauge.llm.support.components import connected_components
from slipgauge.llm.support.groups import TILE_COLUMNS, assign_tiles, rebatch_by_group
from slipgauge.llm.support.inputs import frequent_key_filter
from slipgauge.llm.support.pretokens import SPLIT_PATTERN, pretokenize
from slipgauge.llm.support.texts import (
    TextSegments,
    TextBuffer,
    iter_text_blocks,
    rolling_hashes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    blank_separated,
    make_fuzz_strings,
    find_connected_components,
)
from tests.support.frames import create_df

TEXTS = [*EDGE_CASE_TEXTS, *make_fuzz_strings(20_000)]


def group_by_text(segments: TextSegments) -> list[list[str]]:
    values = [value.decode() for value in segments.values().to_pylist()]
    return [values[start:end] for start, end in pairwise(segments.bounds)]


@pytest.mark.parametrize("texts", [TEXTS, [None], [""], ["'"]])
def test_pretokenize_matches_split_pattern(texts):
    actual = group_by_text(pretokenize(TextBuffer.of(pa.array(texts, pa.string()))))
    assert actual == [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


def test_words_splits_sliced_array_on_ascii_whitespace_only():
    actual = group_by_text(TextBuffer.of(pa.array(TEXTS)[3:]).words())
    assert actual == [
        [f"{word} " for word in blank_separated(text)] for text in TEXTS[3:]
    ]


def test_text_blocks_preserve_rows_and_have_bounded_size():
    blocks = list(
        iter_text_blocks(
            [pa.record_batch({"text": TEXTS}), pa.record_batch({"text": TEXTS})[:0]],
            1000,
        )
    )
    assert pa.concat_batches(blocks)["text"].to_pylist() == TEXTS
    assert max(len(TextBuffer.of(block["text"]).data) for block in blocks) < 1200


@pytest.mark.parametrize("length", [1, 2, 3, 7, 20])
def test_rolling_hashes_uniquely_identify_windows(length):
    values = np.random.default_rng(0).integers(0, 2, 20_000)
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    hashes = rolling_hashes(values, length).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_rebatch_does_not_split_groups_across_batches():
    rows = pa.record_batch({"key": [1, 1, 2, 2, 2, 2, 2, 3, 3, 4]})
    batches = list(
        rebatch_by_group([rows[:3], rows[3:3], rows[3:6], rows[6:9], rows[9:]], ["key"])
    )
    assert [batch["key"].to_pylist() for batch in batches] == [
        [1, 1],
        [2, 2, 2, 2, 2],
        [3, 3, 4],
    ]


def test_frequent_key_filter_selects_top_keys_within_budget(spark):
    counts_df = spark.range(2000).selectExpr("id", "if(id < 10, 1000, 1) AS times")
    selected_keys = {
        row.id
        for row in counts_df.filter(
            frequent_key_filter(counts_df, "id", "times", F.lit(10), 5000)
        ).collect()
    }
    assert set(range(10)) < selected_keys and 300 < len(selected_keys) <= 500


def test_skewed_bucket_tiles_are_bounded_and_cover_each_pair_once(spark):
    entries_df = spark.range(64).selectExpr(
        "id", "CASE WHEN id < 60 THEN 0 WHEN id < 63 THEN 1 ELSE 2 END AS bucket"
    )
    pairs = []
    for tile in (
        assign_tiles(entries_df, 10)
        .groupBy(*TILE_COLUMNS)
        .agg(F.collect_list(F.struct("id", "in_second")))
        .collect()
    ):
        left_ids, right_ids = (
            [row.id for row in tile[-1] if row.in_second == side]
            for side in (False, True)
        )
        assert len(left_ids) <= 20 and len(right_ids) <= 20
        cross_pairs = [(left, right) for left in left_ids for right in right_ids]
        pairs += map(
            sorted,
            (
                combinations(left_ids, 2)
                if tile.first_slice == tile.second_slice
                else cross_pairs
            ),
        )
    assert sorted(map(tuple, pairs)) == [
        *combinations(range(60), 2),
        *combinations(range(60, 63), 2),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(40)),
        *[(500, node) for node in range(400, 600)],
        (7, 7),
        (1, 0),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(create_df(spark, "a long, b long", edges)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_connected_components_with_hub_too_large_to_broadcast(spark, at_scale):
    actual = connected_components(
        create_df(spark, "a long, b long", [(50, node) for node in range(100)])
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 100)]
