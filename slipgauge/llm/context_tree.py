"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens), fitted from byte n-gram counts.

Each byte is decomposed into eight binary decisions. Each decision has its own tree, selected by the byte's preceding
bits, whose nodes at depth ``d`` represent the previous ``d`` bytes. A node mixes its own Krichevsky-Trofimov (KT)
estimate with its children's, using equal prior weights. These block probabilities depend only on counts, not on data
order, so the whole model can be fitted from a distributed count. A prediction mixes the estimates at all depths along
its path, weighting each by its node's posterior given the training texts.

Subtrees are partitioned by the last two context bytes and weighted in parallel. At the maximum depth, a subtree holds
at most 2^24 n-grams regardless of corpus size. The top two levels have fewer than 2^16 nodes and are collected to the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.support.groups import rebatch_by_group
from slipgauge.llm.support.texts import TextBuffer, factorize
from slipgauge.llm.support.units import UnitExtractor

# This byte never occurs in UTF-8, so it serves as both the end-of-text marker and the initial context padding.
BOUNDARY_BYTE = 0xFF

_SUBTREE_DEPTH = 2
_MAX_DEPTH = 4


def byte_ngram_extractor(depth: int) -> UnitExtractor:
    """Return an extractor that packs each byte and its ``depth`` preceding bytes into one integer.

    ASCII letters are lowercased, and an end-of-text marker is appended to each text.
    """
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ParameterError(
            f"the depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH} bytes"
        )
    return UnitExtractor("grams", "long", partial(_extract_ngrams, depth=depth))


def with_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``unit``, ``seen`` and the last byte's code length in ``bits``, given :func:`byte_ngram_extractor` counts."""
    subtree_key = F.shiftright("unit", 8).bitwiseAND((1 << 8 * _SUBTREE_DEPTH) - 1)
    subtrees = (
        counts.withColumn("stem", subtree_key)
        .repartition("stem")
        .sortWithinPartitions("stem")
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngrams in rebatch_by_group(batches, ["stem"]):
            for paths in _weight_subtrees(ngrams, depth):
                yield pa.record_batch(paths.nodes._asdict())

    partial_sums = subtrees.mapInArrow(
        compute_partial_sums, "key long, zeros double, ones double, log_children double"
    )
    totals = (
        partial_sums.groupBy("key")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .sort_by("key")
    )
    top_level = _TreeLevel(*[column.to_numpy() for column in totals.columns])

    def compute_code_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngrams in rebatch_by_group(batches, ["stem"]):
            bits = np.zeros(len(ngrams))
            for paths in _weight_subtrees(ngrams, depth):
                top_paths = paths._replace(
                    nodes=top_level,
                    node=np.searchsorted(top_level.key, paths.nodes.key)[paths.node],
                )
                bits -= np.log2(top_paths.mixed_upward(1).mixed_upward(0).probability)
            yield ngrams.select(["unit", "seen"]).append_column("bits", pa.array(bits))

    return subtrees.mapInArrow(
        compute_code_lengths, "unit long, seen long, bits double"
    )


def _extract_ngrams(texts: TextBuffer, depth: int) -> tuple[pa.Array, np.ndarray]:
    symbols = np.insert(texts.lowered().mapped(), texts.bounds[1:], BOUNDARY_BYTE)
    offsets = texts.bounds + np.arange(len(texts.bounds))
    padded = bytes(7) + symbols.tobytes()
    ngrams = np.ndarray(len(symbols), ">i8", padded, strides=(1,)).astype(np.int64)
    for position in range(depth):
        indices_to_pad = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices_to_pad] |= -1 << 8 * (position + 1)
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return pa.array(ngrams), offsets


class _TreeLevel(NamedTuple):
    """Tree nodes at one depth. Each key packs the context, then a byte holding a leading 1 and the bit prefix."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    # Natural log of the product of the children's weighted probabilities. None for leaves.
    log_children: np.ndarray | None

    def log_estimate(self) -> np.ndarray:
        """Return the log Krichevsky-Trofimov probability of the bits observed at each node."""
        total = self.zeros + self.ones
        return (
            _log_gamma(self.zeros + 0.5)
            + _log_gamma(self.ones + 0.5)
            - _log_gamma(total + 1)
            - math.log(math.pi)
        )


class _DecisionPaths(NamedTuple):
    """State of the leaf-to-root traversal for one binary decision across a batch of n-grams."""

    nodes: _TreeLevel
    # Per n-gram: its node index, its observed bit, and the probability that the deeper nodes assign to that bit.
    node: np.ndarray
    bit: np.ndarray
    probability: np.ndarray

    def mixed_upward(self, depth: int) -> _DecisionPaths:
        """Mix in the estimates of the current nodes, which are at ``depth``, and move up to their parents."""
        key, zeros, ones, log_children = self.nodes
        log_kt = self.nodes.log_estimate()
        if log_children is None:
            log_weighted, kt_weight = log_kt, np.ones(len(key))
        else:
            log_total = np.logaddexp(log_kt, log_children)
            log_weighted, kt_weight = log_total - math.log(2), np.exp(
                log_kt - log_total
            )
        estimate = (np.where(self.bit, ones[self.node], zeros[self.node]) + 0.5) / (
            zeros + ones + 1
        )[self.node]
        probability = (
            kt_weight[self.node] * estimate
            + (1 - kt_weight[self.node]) * self.probability
        )

        parent_ids, parent_keys = factorize(key & ((1 << 8 * depth) - 1))
        parents = _TreeLevel(
            parent_keys.to_numpy(),
            *[
                np.bincount(parent_ids, values)
                for values in (zeros, ones, log_weighted)
            ],
        )
        return _DecisionPaths(parents, parent_ids[self.node], self.bit, probability)


def _weight_subtrees(ngrams: pa.RecordBatch, depth: int) -> Iterator[_DecisionPaths]:
    """For each of the eight decisions, weight complete subtrees and yield the paths at the level above them."""
    packed = ngrams["unit"].to_numpy()
    train_counts = ngrams["trained"].to_numpy()
    for shift in reversed(range(8)):
        bit = (packed >> shift) & 1
        bit_prefix = (packed & 0xFF | 0x100) >> (shift + 1)
        leaf_ids, leaf_keys = factorize(packed & ~0xFF | bit_prefix)
        leaves = _TreeLevel(
            leaf_keys.to_numpy(),
            np.bincount(leaf_ids, train_counts * (1 - bit)),
            np.bincount(leaf_ids, train_counts * bit),
            None,
        )
        paths = _DecisionPaths(leaves, leaf_ids, bit, np.zeros(len(packed)))
        for level in range(depth, _SUBTREE_DEPTH - 1, -1):
            paths = paths.mixed_upward(level)
        yield paths


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = factorize(values)
    return np.fromiter(map(math.lgamma, uniques.to_numpy()), np.float64, len(uniques))[
        codes
    ]
