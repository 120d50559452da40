"""Measure the link recall of the approximate search in :mod:`slipgauge.llm.embedding_dedup`.

A given set of query vectors is compared with every vector by brute force. The queries are broadcast in size-bounded
blocks, with one scan per block, and the scans return only counts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.llm.support.vectors import (
    to_scaled_matrix,
    is_finite_nonzero,
    iter_row_blocks,
    normalize_rows,
)
from slipgauge.runtime.workspace import materialize


def compute_link_recall(
    vectors: DataFrame,
    clusters: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    *,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return one row with the number of ``queries``, their ``found_links``, their ``true_links`` and the ``recall``.

    ``clusters`` is the output of :func:`~slipgauge.llm.embedding_dedup.cluster_by_embedding` for ``vectors`` and
    supplies the found links. Rows that are invalid there are excluded here too, and duplicate rows all count. Recall
    is null if there are no true links.
    """
    valid_vectors = vectors.filter(
        F.isnotnull(id_col) & is_finite_nonzero(F.col(vector_col))
    )
    columns = (
        F.col(id_col).alias("id"),
        F.col(vector_col).alias("vector"),
        F.size(vector_col).alias("length"),
    )
    candidates = valid_vectors.select(*columns)
    queries = materialize(valid_vectors.filter(is_query).select(*columns))

    true_links = 0
    for dim, count in queries.groupBy("length").count().collect():
        is_same_dim = F.col("length") == dim
        n_blocks = math.ceil(8 * dim * count / broadcast_bytes)
        for block in range(n_blocks):
            block_queries = queries.filter(
                is_same_dim & (F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block)
            )
            distinct_queries = block_queries.groupBy("vector").count().toArrow()
            true_links += (
                _count_true_links(
                    distinct_queries, candidates.filter(is_same_dim), threshold
                )
                if len(distinct_queries)
                else 0
            )

    query_links = queries.join(
        clusters.select(F.col(id_col).alias("id"), "n_links").distinct(), "id"
    )
    totals = query_links.agg(
        F.count("*").alias("queries"),
        F.coalesce(F.sum("n_links"), F.lit(0)).alias("found_links"),
    )
    return totals.selectExpr(
        "*",
        f"{true_links}L AS true_links",
        "try_divide(found_links, true_links) AS recall",
    )


def _count_true_links(
    queries: pa.Table, candidates: DataFrame, threshold: float
) -> int:
    """Count links from each query ``vector`` to ``candidates``, weighted by its ``count`` and excluding self-links."""
    counts = queries["count"].to_numpy()
    queries_bc = candidates.sparkSession.sparkContext.broadcast(
        (normalize_rows(to_scaled_matrix(queries["vector"])), counts)
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_vectors, copies = queries_bc.value
        for batch in filter(len, batches):
            points = normalize_rows(to_scaled_matrix(batch["vector"]))
            match_masks = (
                points[block] @ query_vectors.T >= threshold
                for block in iter_row_blocks(len(points), len(copies))
            )
            yield pa.record_batch(
                [np.array([mask.sum(axis=0) @ copies for mask in match_masks])],
                ["links"],
            )

    (total_links,) = (
        candidates.select("vector")
        .mapInArrow(count_links, "links long")
        .agg(F.sum("links"))
        .first()
    )
    queries_bc.destroy()
    return total_links - int(counts.sum())
