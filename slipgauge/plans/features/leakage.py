"""Leakage checks that detect features derived from data recorded after the prediction date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.tasks import start_state
from slipgauge.operators.frames import explode_rows
from slipgauge.operators.rules import violations
from slipgauge.plans.features.hindsight import (
    IS_RECORD_PRESENT,
    with_saved_start,
    with_saved_state,
    with_point_in_time_workload,
)
from slipgauge.sources.tables import SourceTables

_COMPARED_COLUMNS = (
    "task_id",
    "prediction_date",
    "planned_start_date",
    "planned_end_date",
    "started_late_cat",
    "employee_active_workload",
    "calculated_overdue",
)
_MISMATCH_CONDITIONS = {
    "already_completed": "saved_status <=> 'completed'",
    "not_eligible_then": "(saved_end_date > prediction_date) IS NOT TRUE",
    "deadline": "NOT saved_end_date <=> planned_end_date",
    "start_state": "saved_start_state != started_late_cat",
    "workload": "NOT scheduled_tasks <=> employee_active_workload",
}
# Each check evaluates to true for an affected task and to null when it does not apply.
_LEAKAGE_CHECKS = {"not_on_record": f"NOT {IS_RECORD_PRESENT}"} | {
    name: f"if({IS_RECORD_PRESENT}, {condition}, NULL)"
    for name, condition in _MISMATCH_CONDITIONS.items()
}


def run_leakage_checks(features: DataFrame, tables: SourceTables) -> DataFrame:
    """Compare each labelled task's features with its point-in-time values, returning its label and one column per check."""
    states = with_saved_state(
        features.filter("calculated_overdue IS NOT NULL").select(*_COMPARED_COLUMNS),
        tables,
    )
    point_in_time = with_point_in_time_workload(
        with_saved_start(states, tables), tables
    )
    comparison = point_in_time.withColumn(
        "saved_start_state", start_state("saved_actual_start_date")
    )
    return comparison.select(
        "task_id", "calculated_overdue", *aliased_exprs(**_LEAKAGE_CHECKS)
    )


def get_affected_tasks(check_results: DataFrame) -> DataFrame:
    """Return one row per failed check, identified by ``task_id`` and ``check_name``."""
    return violations(
        check_results, {name: name for name in _LEAKAGE_CHECKS}
    ).selectExpr("task_id", "rule AS check_name")


def build_leakage_report(check_results: DataFrame) -> DataFrame:
    """Count the affected tasks per check. An overdue share unlike that of unaffected tasks indicates target leakage."""

    def overdue_share(condition: str) -> Column:
        return F.expr(f"avg(int(calculated_overdue)) FILTER (WHERE {condition})")

    return check_results.select(
        explode_rows(
            {
                "check_name": name,
                "checked_tasks": F.count(name),
                "affected_tasks": F.count_if(name),
                "overdue_share_affected": overdue_share(name),
                "overdue_share_unaffected": overdue_share(f"NOT {name}"),
            }
            for name in _LEAKAGE_CHECKS
        )
    )
