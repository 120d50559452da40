"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from slipgauge.errors import ParameterError
from slipgauge.llm.queries import near_duplicate_documents
from slipgauge.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    blank_separated,
    make_documents,
    lowered,
    random_text,
    load_sample_texts,
    find_connected_components,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df


def fingerprint(text: str | None) -> int:
    words = blank_separated(lowered(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints: dict[int, int], radius: int = 3) -> dict[int, int]:
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    masks = build_covering_masks(radius)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


def test_clusters_edge_cases_bit_ties_and_near_duplicates(spark):
    rng = random.Random(0)
    original = random_text(rng, 400)
    long_text = random_text(rng, 400_000)
    near_duplicates = [
        f"{original} {random_text(rng, rng.randrange(8))}" for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "bits tie in two",
        *near_duplicates,
        original.upper(),
        long_text,
        f"{long_text} end",
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    clusters = brute_force_groups(fingerprints)
    assert_rows_equal(
        cluster_by_simhash(make_documents(spark, texts)),
        [
            (doc_id, to_signed_int64(bits), clusters[doc_id])
            for doc_id, bits in fingerprints.items()
        ],
    )


def test_skewed_buckets_and_chains_match_brute_force(spark, at_scale):
    rng = random.Random(1)

    def flip_random_bits(bits: int, count: int, width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(12):
        chain.append(flip_random_bits(chain[-1], 4 if step == 6 else 3))
    values = [
        *[centre] * 500,
        *[flip_random_bits(centre, rng.randrange(2, 7), width=30) for _ in range(1500)],
        *chain,
    ]
    fingerprints = dict(zip(rng.sample(range(10**6), len(values)), values))
    fingerprints_df = create_df(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
    )
    assert_rows_equal(
        cluster_fingerprints(fingerprints_df).drop("fingerprint"),
        brute_force_groups(fingerprints).items(),
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "A  b c"), (None, "a b c"), (3, "other")]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "fingerprint", "component_id"
    )
    assert_rows_equal(
        cluster_by_simhash(docs_df).drop("fingerprint"),
        [(1, 1), (1, 1), (2, 1), (None, None), (3, 3)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a b c"), (None, "a b c"), (3, "other")],
    )


def test_handles_empty_input_and_rejects_out_of_range_radius(spark):
    assert_rows_equal(cluster_by_simhash(make_documents(spark, [])), [])
    with pytest.raises(ParameterError):
        build_covering_masks(8)


def test_sample_document_clusters_match_brute_force(spark, sample_source):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in load_sample_texts(sample_source).items()
    }
    clusters = brute_force_groups(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", clusters[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows_equal(near_duplicate_documents(spark, sample_source), expected)
