"""Ridge regression on two crossed factors that both have too many levels for one coefficient vector."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import ConvergenceError, ParameterError
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.joins import repeated_lookup
from slipgauge.runtime.workspace import materialize, release_materialized, supersede

_log = logging.getLogger(__name__)


def fit_crossed_effects(
    cells: DataFrame,
    factor: str,
    control: str,
    size: str,
    total: str,
    *,
    penalty: float,
    tolerance: float = 1e-7,
    max_iterations: int = 200,
) -> DataFrame:
    """Estimate the ``effect`` of each level of ``factor``, adjusted for ``control``.

    ``cells`` has one row per pair of levels, with the count (``size``) and sum (``total``) of its observations. The
    effects minimise the squared error of ``observation = factor effect + control effect``, plus ``penalty`` times the
    sum of squared effects.

    The control effects are eliminated from the normal equations, and the reduced system is solved by conjugate
    gradients with a diagonal preconditioner. Every row of that system is diagonally dominant by at least ``penalty``,
    so each effect's error is bounded by the largest residual divided by ``penalty``. The fit stops when that bound is
    within ``tolerance``, and raises :class:`ConvergenceError` if that takes more than ``max_iterations``.
    """
    if penalty <= 0:
        raise ParameterError(f"the penalty must be positive, not {penalty}")
    cells = materialize(
        cells.select(
            *aliased_exprs(level=factor, control=control, size=size, total=total)
        )
    )
    with (
        repeated_lookup(cells, "level", spread_by="control") as with_levels,
        repeated_lookup(cells, "control", spread_by="level") as with_controls,
    ):
        equations = _NormalEquations(cells, with_levels, with_controls, float(penalty))
        solution = _solve_conjugate_gradient(
            equations, tolerance * penalty, max_iterations
        )
    release_materialized(cells)
    return solution.select(F.col("level").alias(factor), "effect")


@dataclass(frozen=True)
class _NormalEquations:
    """Matrix-free normal equations for the factor effects, represented by the table of cells."""

    cells: DataFrame
    with_levels: Callable[[DataFrame], DataFrame]
    with_controls: Callable[[DataFrame], DataFrame]
    penalty: float

    @property
    def _mass(self) -> str:
        return f"(sum(size) + {self.penalty}D)"

    def initial_state(self) -> DataFrame:
        """Return each level's matrix ``diagonal``, zero ``effect``, ``residual`` and initial search ``direction``."""
        controls = self.cells.groupBy("control").agg(
            *aliased_exprs(mass=self._mass, pooled="sum(total)")
        )
        diagonal = f"sum(size * (1 - size / mass)) + {self.penalty}D"
        levels = self.with_controls(controls).groupBy("level")
        system = levels.agg(
            *aliased_exprs(
                diagonal=diagonal, residual="sum(total - size * (pooled / mass))"
            )
        )
        return materialize(
            system.select(
                "*", *aliased_exprs(effect="0D", direction="residual / diagonal")
            )
        )

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the matrix and ``direction``, by aggregating cells by control, then by level."""
        cell_directions = self.with_levels(state.select("level", "direction"))
        controls = cell_directions.groupBy("control").agg(
            *aliased_exprs(taken=f"sum(size * direction) / {self._mass}")
        )
        level_sums = (
            self.with_controls(controls)
            .groupBy("level")
            .agg(*aliased_exprs(mass=self._mass, taken="sum(size * taken)"))
        )
        # Use a sort-merge join: both sides have a row per level, and a broadcast would collect one to the driver every iteration.
        return level_sums.join(state.hint("merge"), "level").select(
            *state.columns, *aliased_exprs(image="mass * direction - taken")
        )


def _solve_conjugate_gradient(
    equations: _NormalEquations, residual_tolerance: float, max_iterations: int
) -> DataFrame:
    state = materialized = equations.initial_state()
    for iteration in range(max_iterations):
        state = materialized = supersede(materialized, equations.with_image(state))
        stats = state.agg(
            *aliased_exprs(
                largest_residual="coalesce(max(abs(residual)), 0)",
                curvature="sum(direction * image)",
                residual_norm="sum(residual * residual / diagonal)",
                overlap="sum(residual * image / diagonal)",
                image_norm="sum(image * image / diagonal)",
            )
        ).first()
        _log.info(
            "iteration %d: residual %.3g, allowed %.3g",
            iteration,
            stats.largest_residual,
            residual_tolerance,
        )
        if stats.largest_residual <= residual_tolerance:
            return state
        step_size = stats.residual_norm / stats.curvature
        # Derive the next residual norm from these aggregates to avoid a second pass in every iteration.
        next_norm = (
            stats.residual_norm
            - 2 * step_size * stats.overlap
            + step_size**2 * stats.image_norm
        )
        state = _conjugate_gradient_step(
            state, step_size, momentum=max(next_norm, 0) / stats.residual_norm
        )
    raise ConvergenceError(
        f"a residual is still above {residual_tolerance:g} after {max_iterations} iterations"
    )


def _conjugate_gradient_step(
    state: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    residual = F.col("residual") - step_size * F.col("image")
    return state.select(
        "level",
        "diagonal",
        (F.col("effect") + step_size * F.col("direction")).alias("effect"),
        residual.alias("residual"),
        (residual / F.col("diagonal") + momentum * F.col("direction")).alias(
            "direction"
        ),
    )
