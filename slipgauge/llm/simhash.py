"""Near-duplicate detection on 64-bit SimHash fingerprints, using covering locality-sensitive hashing.

The bit masks (Pagh, "Locality-sensitive Hashing without False Negatives") guarantee that two fingerprints within the
Hamming radius collide under at least one mask. There are no false negatives, and every candidate's distance is
verified. Fingerprints are deduplicated before the search, oversized buckets are split into tiles, and each tile emits
a spanning forest rather than all its matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.support.components import connected_components, union_edges
from slipgauge.llm.support.groups import TILE_COLUMNS, assign_tiles, rebatch_by_group
from slipgauge.llm.support.inputs import select_id_and_text
from slipgauge.llm.support.texts import (
    TextBuffer,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    segment_sums,
    extract_slices,
    iter_text_blocks,
)
from slipgauge.operators.joins import lookup_join
from slipgauge.runtime.workspace import materialize

_SEED = 42
_FINGERPRINT_BITS = 64
# The number of masks doubles with each bit of radius.
_MAX_RADIUS = 7
_MAX_SLICE_ROWS = 1 << 14


def cluster_by_simhash(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Cluster near-duplicate texts and return ``id_col``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints (see :func:`compute_fingerprints`) are linked if their Hamming distance is at most ``radius``.
    ``component_id`` is the smallest integer id in the row's connected component. All texts without words therefore form
    one cluster. Duplicate rows are preserved. A row with a null id is never linked and has a null ``component_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    return cluster_fingerprints(
        materialize(compute_fingerprints(docs, id_col, text_col, shingle)),
        id_col,
        radius,
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_by_simhash` cluster, with all its columns.

    Rows sharing that id and text are deduplicated. Rows with a null id belong to no cluster and are all kept.
    """
    grouped_by_id = (
        cluster_by_simhash(docs, id_col, text_col, shingle, radius)
        .dropna()
        .groupBy(F.col(id_col).alias("id"))
    )
    id_stats = grouped_by_id.agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id")
    )
    # Materialize the ids so Spark knows their size and can avoid shuffling the texts when there are few.
    affected_ids = materialize(id_stats.filter("id != component_id OR rows > 1"))
    unaffected_docs = docs.join(
        affected_ids, docs[id_col] == affected_ids["id"], "left_anti"
    )
    duplicated_root_ids = affected_ids.filter("id = component_id")
    if duplicated_root_ids.isEmpty():
        return unaffected_docs
    duplicated_docs = docs.join(
        duplicated_root_ids, docs[id_col] == duplicated_root_ids["id"], "left_semi"
    )
    return unaffected_docs.union(duplicated_docs.dropDuplicates([id_col, text_col]))


def compute_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
) -> DataFrame:
    """Return ``id_col`` and the SimHash ``fingerprint`` of the full text, as a signed integer, for every row.

    Words are split on ASCII whitespace and ASCII-lowercased. Every ``shingle`` consecutive words are joined by spaces
    and hashed with XXH64; a shorter text is a single shingle. A bit is set if it is set in more than half of the
    hashes, so ties give 0. A null or empty text has a fingerprint of 0.
    """
    if shingle < 1:
        raise ParameterError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.record_batch(
                [block["id"], _simhash_texts(TextBuffer.of(block["text"]), shingle)],
                ["id", "fingerprint"],
            )

    texts = select_id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(
        fingerprint_batches, f"{texts.schema[:1].toDDL()}, fingerprint long"
    ).toDF(id_col, "fingerprint")


def cluster_fingerprints(
    fingerprints: DataFrame, id_col: str = "doc_id", radius: int = 3
) -> DataFrame:
    """Cluster a table of ``id_col`` and ``fingerprint`` as :func:`cluster_by_simhash` does.

    The input is read several times, so it should be materialized.
    """
    rows = fingerprints.select(F.col(id_col).cast("long").alias("id"), "fingerprint")
    unique_fingerprints = materialize(
        rows.dropna().groupBy("fingerprint").agg(F.min("id").alias("id"))
    )

    masked_fingerprints = [
        F.col("fingerprint").bitwiseAND(int(mask))
        for mask in build_covering_masks(radius).view(np.int64)
    ]
    buckets = F.array(
        *[
            F.xxhash64(F.lit(mask_index), bits)
            for mask_index, bits in enumerate(masked_fingerprints)
        ]
    )
    tiles = assign_tiles(
        unique_fingerprints.withColumn("bucket", F.explode(buckets)), _MAX_SLICE_ROWS
    )
    sorted_tiles = tiles.repartition(*TILE_COLUMNS).sortWithinPartitions(
        *TILE_COLUMNS, "in_second"
    )
    edges = sorted_tiles.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "id long, root long"
    )

    components = unique_fingerprints.join(connected_components(edges), "id", "left")
    component_lookup = components.select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    clustered = lookup_join(rows, component_lookup, "fingerprint", spread_by="id")
    component_id = F.when(F.isnotnull("id"), F.coalesce("component_id", "id"))
    return clustered.select(
        F.col("id").alias(id_col), "fingerprint", component_id.alias("component_id")
    )


def build_covering_masks(radius: int) -> np.ndarray:
    """Build bit masks such that, for any ``radius`` bit positions, at least one mask excludes them all.

    Each position is assigned a non-zero vector of ``radius + 1`` bits. Each non-zero vector ``v`` defines a mask of the
    positions whose dot product with ``v`` is odd. For any ``radius`` vectors, some ``v`` is orthogonal to all of them.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ParameterError(f"the radius must be from 0 to {_MAX_RADIUS} bits")
    vectors = np.arange(1, 2 << radius)
    position_vectors = np.resize(
        np.random.default_rng(_SEED).permutation(vectors), _FINGERPRINT_BITS
    )
    mask_bits = np.bitwise_count(vectors[:, None] & position_vectors) % 2
    return np.packbits(mask_bits, axis=1, bitorder="little").view("<u8").ravel()


def _simhash_texts(texts: TextBuffer, shingle: int) -> np.ndarray:
    words = texts.lowered().words()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle + 1, 1), 0
    )
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    text_ids = offsets_to_segment_ids(sizes_to_offsets(shingle_counts))
    shingle_ends = np.minimum(shingle_starts + shingle, words.bounds[text_ids + 1])
    shingles = extract_slices(
        words.data, words.starts[shingle_starts], words.starts[shingle_ends] - 1
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )

    # Building a histogram per byte and expanding it to bit counts is much cheaper than counting 64 bits separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(
            text_ids * 256 + byte_values, minlength=len(word_counts) * 256
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges, vectorized across tiles: each step compares every row with its next candidate."""
    for batch in rebatch_by_group(batches, TILE_COLUMNS):
        bucket, first_slice, second_slice = (
            batch[name].to_numpy() for name in TILE_COLUMNS
        )
        tile_offsets = np.append(
            find_run_starts(bucket, first_slice, second_slice), len(batch)
        )
        tile_ids = offsets_to_segment_ids(tile_offsets)
        in_first = ~np.asarray(batch["in_second"])
        second_starts = tile_offsets[:-1] + segment_sums(in_first, tile_offsets)
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        ids, row_to_node = np.unique(batch["id"].to_numpy(), return_inverse=True)
        roots = np.arange(len(ids))

        left = np.flatnonzero(in_first)
        right = np.where(
            first_slice[left] == second_slice[left],
            left + 1,
            second_starts[tile_ids[left]],
        )
        tile_ends = tile_offsets[tile_ids[left] + 1]
        while (active := right < tile_ends).any():
            left = left[active]
            right = right[active]
            tile_ends = tile_ends[active]
            within_radius = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
            )
            roots = union_edges(
                roots,
                row_to_node[left[within_radius]],
                row_to_node[right[within_radius]],
            )
            right += 1
        non_root = roots != np.arange(len(ids))
        yield pa.record_batch([ids[non_root], ids[roots[non_root]]], ["id", "root"])
