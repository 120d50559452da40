"""Approximately equal-frequency binning of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.ordered import with_running_totals

_CELLS_PER_BIN = 8


@dataclass(frozen=True)
class Binning:
    """Ascending bin edges per column. Each edge is the inclusive lower bound of a bin after the first."""

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str], bins: int) -> Binning:
        """Fit ``bins`` bins per column in one scan, or one bin per distinct value if there are fewer values.

        Values are pre-aggregated by quantile and by rank into a bounded number of narrow cells, which are then merged
        into bins as evenly as possible. A frequent value therefore uses only one bin. The cells come from exact
        counts, so unlike sampled or sketched quantiles they do not depend on partitioning.
        """
        values = df.select(
            *aliased_exprs(**{name: f"double({name})" for name in columns})
        ).unpivot([], None, "name", "value")
        counts = (
            values.dropna()
            .groupBy("name", "value")
            .agg(*aliased_exprs(rows="count(*)", kinds="1"))
        )
        ranked = with_running_totals(counts, ["rows", "kinds"], ["value"], by=["name"])
        num_steps = _CELLS_PER_BIN * bins
        cell_keys = aliased_exprs(
            by_quantile=f"floor({num_steps} * (running_rows - rows / 2) / total_rows)",
            by_rank=f"{num_steps} * running_kinds div total_kinds",
        )
        cells = (
            ranked.groupBy("name", *cell_keys)
            .agg(*aliased_exprs(start="min(value)", rows="sum(rows)"))
            .collect()
        )
        edges = {}
        for name in columns:
            column_cells = sorted(
                (cell.start, cell.rows) for cell in cells if cell.name == name
            )
            edges[name] = [
                column_cells[cut][0]
                for cut in _find_balanced_cuts([size for _, size in column_cells], bins)
            ]
        return cls(edges)

    def numbers(self) -> Column:
        """Return an array of each column's zero-based bin index. Out-of-range values fall into the first or last bin."""
        return F.array(
            *[F.expr(_bin_index_sql(name, edges)) for name, edges in self.edges.items()]
        )


def _find_balanced_cuts(sizes: Sequence[int], num_groups: int) -> list[int]:
    """Return the indices that split the cells into contiguous groups, minimising the sum of squared group sizes."""
    prefix_sums = np.cumsum([0.0, *sizes])
    range_sums = prefix_sums - prefix_sums[:, None]
    costs = np.where(range_sums > 0, range_sums**2, np.inf)
    min_costs, backpointers = costs[0], []
    for _ in range(min(num_groups, len(sizes)) - 1):
        total_costs = min_costs[:, None] + costs
        min_costs = total_costs.min(axis=0)
        backpointers.append(total_costs.argmin(axis=0))
    cuts = [len(sizes)]
    for previous_cut in reversed(backpointers):
        cuts.insert(0, previous_cut[cuts[0]])
    return cuts[:-1]


def _bin_index_sql(column: str, edges: Sequence[float]) -> str:
    when_clauses = " ".join(
        f"WHEN {column} < {edge!r}D THEN {index}" for index, edge in enumerate(edges)
    )
    return f"CASE {when_clauses} ELSE {len(edges)} END" if edges else "0"
