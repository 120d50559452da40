"""Near-duplicate detection on embeddings, using spherical k-means cells and blocked cosine similarity within each cell.

Each vector is assigned to several of its nearest cells, so a cell boundary rarely separates a similar pair. A pair that
shares several cells is counted only in the lowest-numbered one. Identical vectors are deduplicated before the search,
oversized cells are split into tiles, and each tile emits link counts and a spanning forest instead of individual pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.support.components import connected_components, union_edges
from slipgauge.llm.support.groups import TILE_COLUMNS, assign_tiles
from slipgauge.llm.support.inputs import repartition_small_input
from slipgauge.llm.support.vectors import (
    to_scaled_matrix,
    is_finite_nonzero,
    iter_row_blocks,
    normalize_rows,
)
from slipgauge.operators.joins import lookup_join
from slipgauge.runtime.workspace import materialize, release_materialized, supersede

# Size limits, in float64 elements, for the broadcast centroids and for one slice of a cell.
_MAX_CENTROID_ELEMENTS = 8 << 20
_MAX_SLICE_ELEMENTS = 2 << 20

_TILE_RESULT_SCHEMA = "id long, root long, links long"


def cluster_by_embedding(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    *,
    probes: int = 5,
    cells: int | None = None,
    samples_per_cell: int = 64,
    iterations: int = 3,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors in the same cell are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` is the number of other rows linked to a row, ``component_id`` is the smallest integer id in its
    connected component, and ``kept`` flags the representative row with that id.

    Each vector is assigned to its ``probes`` nearest cells; more probes improve recall, which
    :mod:`slipgauge.llm.embedding_recall` measures. ``cells`` defaults to twice the square root of the number of
    distinct vectors. Centroids are fitted in ``iterations`` passes over a sample of about ``samples_per_cell`` vectors
    per cell, and then every vector is assigned.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or has a null id; rows
    with a null id also get a null ``component_id`` and are kept. Vectors of different dimensions are never linked.
    Duplicate rows count as extra copies of their vector. Other columns are ignored, and empty input gives empty output.
    """
    if (
        not 0 < threshold <= 1
        or min(probes, samples_per_cell, 1 if cells is None else cells) < 1
    ):
        raise ParameterError(
            "the threshold must be in (0, 1], and probes, cells and samples must be positive"
        )
    rows = _with_digests(vectors, id_col, vector_col)
    valid_groups = rows.filter("digest IS NOT NULL").groupBy("digest", "vector")
    distinct_vectors = materialize(
        valid_groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    dim_counts = distinct_vectors.groupBy(F.size("vector").alias("length")).count()
    most_common_dim = F.max_by("length", F.struct("count", "length"))
    n_distinct, dim = dim_counts.agg(F.sum("count"), most_common_dim).first()
    n_distinct, dim = n_distinct or 1, dim or 1
    cells = max(
        1, min(cells or 2 * math.isqrt(n_distinct), _MAX_CENTROID_ELEMENTS // dim)
    )
    is_sampled = (
        F.pmod(F.xxhash64("digest"), F.lit(n_distinct)) < cells * samples_per_cell
    )
    sample = materialize(
        distinct_vectors.filter(is_sampled & (F.size("vector") == dim)).select(
            "digest", "vector"
        )
    )
    centroids = _fit_centroids(sample, cells, iterations)
    release_materialized(sample)

    assignments = materialize(
        _assign_cells(
            distinct_vectors.select("id", "copies", "vector"), centroids, probes
        )
    )
    cell_members = assignments.withColumn("cell", F.explode("cells"))
    tiles = assign_tiles(
        cell_members.withColumn("bucket", F.struct("cell", F.size("vector"))),
        _MAX_SLICE_ELEMENTS // dim + 1,
    )
    tile_results = supersede(
        assignments,
        tiles.groupBy(*TILE_COLUMNS).applyInArrow(
            lambda tile: _find_links_in_tile(tile, threshold), _TILE_RESULT_SCHEMA
        ),
    )

    link_counts = tile_results.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(tile_results.select("id", "root"))
    per_vector = distinct_vectors.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    results_by_digest = per_vector.selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        rows.select("id", "digest"), results_by_digest, "digest", spread_by="id"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _with_digests(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id``, ``vector`` and the vector's SHA-256 ``digest``, which is null for a null id or invalid vector."""
    rows = repartition_small_input(
        vectors.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
    )
    is_valid = F.isnotnull("id") & is_finite_nonzero(F.col("vector"))
    return rows.withColumn(
        "digest", F.when(is_valid, F.unhex(F.sha2(F.col("vector").cast("string"), 256)))
    )


def _fit_centroids(sample: DataFrame, cells: int, iterations: int) -> np.ndarray:
    """Run spherical k-means, updating each centroid to the normalized sum of the unit vectors assigned to it."""
    seeds = sample.orderBy("digest").limit(cells).toArrow()["vector"]
    if not len(seeds):
        return np.ones((1, 1))
    centroids = normalize_rows(to_scaled_matrix(seeds))
    for _ in range(iterations):
        sums = _sum_vectors_by_cell(sample, centroids)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
    return centroids


def _sum_vectors_by_cell(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids_bc.value)
        for batch in filter(len, batches):
            points = normalize_rows(to_scaled_matrix(batch["vector"]))
            np.add.at(
                sums, _find_nearest_cells(points, centroids_bc.value, 1)[:, 0], points
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [flat_indices, sums.flat[flat_indices]], ["place", "value"]
        )

    partial_sums = sample.select("vector").mapInArrow(
        compute_partial_sums, "place long, value double"
    )
    flat_indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    centroids_bc.unpersist()
    return np.bincount(
        flat_indices.to_numpy(), values.to_numpy(), centroids.size
    ).reshape(centroids.shape)


def _assign_cells(vectors: DataFrame, centroids: np.ndarray, probes: int) -> DataFrame:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    probes = min(probes, len(centroids))

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims):
                # For vectors of a different dimension, truncate or repeat the centroids to match.
                resized_centroids = centroids_bc.value.take(
                    np.arange(dim), axis=1, mode="wrap"
                )
                rows = batch.filter(dims == dim)
                nearest = _find_nearest_cells(
                    to_scaled_matrix(rows["vector"]), resized_centroids, probes
                )
                cell_lists = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * probes, nearest.astype(np.int32).ravel()
                )
                yield rows.append_column("cells", cell_lists)

    return vectors.mapInArrow(
        assign_partition, f"{vectors.schema.toDDL()}, cells array<int>"
    )


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, probes: int
) -> np.ndarray:
    nearest = np.empty((len(points), probes), np.int64)
    for block in iter_row_blocks(len(points), len(centroids)):
        nearest[block] = np.argpartition(
            -points[block] @ centroids.T, probes - 1, axis=1
        )[:, :probes]
    return nearest


def _find_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's smallest reachable id in this tile and the link count attributed to this tile."""
    tile = tile.sort_by("id")
    ids, copies, in_second = (
        tile[name].to_numpy() for name in ("id", "copies", "in_second")
    )
    points = to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(points, axis=1)
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    earlier_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1)

    is_diagonal = tile["first_slice"][0] == tile["second_slice"][0]
    first_indices = np.flatnonzero(~in_second)
    second_indices = first_indices if is_diagonal else np.flatnonzero(in_second)
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    second_points = points[second_indices].T
    for block in iter_row_blocks(len(first_indices), len(second_indices)):
        block_indices = first_indices[block]
        col_offset = block.start if is_diagonal else 0
        similarities = (
            points[block_indices]
            @ second_points[:, col_offset:]
            / np.outer(norms[block_indices], norms[second_indices[col_offset:]])
        )
        row, column = np.nonzero(
            np.triu(similarities >= threshold, 1)
            if is_diagonal
            else similarities >= threshold
        )
        left = block_indices[row]
        right = second_indices[col_offset + column]
        roots = union_edges(roots, left, right)
        for earlier_cell in earlier_cells.T:
            is_new_pair = (cells[right] != earlier_cell[left, None]).all(axis=1)
            left = left[is_new_pair]
            right = right[is_new_pair]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
    return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        (link_counts > 0) | (ids != ids[roots])
    )
