"""Position overdue rates, adjusted to be comparable across departments and initiatives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.effects import fit_crossed_effects
from slipgauge.operators.joins import lookup_join
from slipgauge.plans.dataset.hierarchy import with_ancestors
from slipgauge.plans.dataset.organisation import get_positions_with_department
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.runtime.workspace import materialize, release_materialized
from slipgauge.sources.tables import Source, SourceTables, open_source


def adjusted_position_rates(
    spark: SparkSession, source: Source, as_of: date = AS_OF, penalty: float = 20
) -> DataFrame:
    """Estimate each position's overdue rate, controlling for its department and initiatives.

    The residual from the department rate is decomposed into a position effect and a KSI effect. ``penalty``
    regularizes both as if each had that many extra tasks with zero residual, so a position with few tasks stays near
    the overall rate. Raises :class:`~slipgauge.errors.ConvergenceError` if the fit does not converge.
    """
    tables = open_source(spark, source)
    predicate = "calculated_overdue IS NOT NULL AND position_id IS NOT NULL"
    tasks = get_distinct_tasks(
        tables, as_of, where=predicate, text=["position_id", "major_activity_id"]
    )
    grouped = (
        with_ancestors(tasks, tables)
        .filter("ksi_id IS NOT NULL")
        .groupBy("position_id", "ksi_id")
    )
    pair_counts = materialize(
        grouped.agg(
            *aliased_exprs(tasks="count(*)", overdue="count_if(calculated_overdue)")
        )
    )

    rates = materialize(_compute_raw_rates(pair_counts, tables))
    joined = lookup_join(
        pair_counts,
        rates.select("position_id", "department_rate"),
        "position_id",
        spread_by="ksi_id",
    )
    residuals = joined.filter("department_rate IS NOT NULL").selectExpr(
        "*", "overdue - tasks * department_rate AS excess"
    )
    effects = fit_crossed_effects(
        residuals,
        "position_id",
        "ksi_id",
        size="tasks",
        total="excess",
        penalty=penalty,
    )
    release_materialized(pair_counts)

    overall_rate = rates.agg(F.expr("sum(overdue) / sum(tasks)")).scalar()
    return rates.join(effects, "position_id").select(
        "position_id",
        "tasks",
        "raw_rate",
        "department_rate",
        (overall_rate + F.col("effect")).alias("adjusted_rate"),
    )


def _compute_raw_rates(pair_counts: DataFrame, tables: SourceTables) -> DataFrame:
    """Compute ``tasks``, ``overdue``, ``raw_rate`` and ``department_rate`` for each existing position."""
    # Wrap the key in a struct to make the join null-safe, so positions without a department form one group.
    departments = get_positions_with_department(tables).select(
        "position_id", F.struct("department_id").alias("department")
    )
    totals = pair_counts.groupBy("position_id").agg(
        *aliased_exprs(tasks="sum(tasks)", overdue="sum(overdue)")
    )
    position_rates = totals.join(departments, "position_id").withColumn(
        "raw_rate", F.expr("overdue / tasks")
    )
    department_rates = position_rates.groupBy("department").agg(
        *aliased_exprs(department_rate="sum(overdue) / sum(tasks)")
    )
    return lookup_join(
        position_rates,
        materialize(department_rates),
        "department",
        spread_by="position_id",
    )
