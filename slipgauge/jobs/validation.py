"""Data quality checks that determine whether the data is fit for reporting and training."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF, MAX_CONFLICTS
from slipgauge.jobs.dataset import load_or_export_dataset
from slipgauge.model.matrix import get_feature_names
from slipgauge.model.risk import find_leaking_features
from slipgauge.operators.frames import union_all
from slipgauge.operators.gates import check_violations, check_unique
from slipgauge.plans.dataset.organisation import with_position_department
from slipgauge.plans.dataset.tasks import get_distinct_tasks, with_outcome
from slipgauge.plans.features.checkpoint import (
    get_eligible_tasks,
    check_deadline_after_checkpoint,
)
from slipgauge.plans.quality import rules
from slipgauge.sources.published import Outputs
from slipgauge.sources.tables import Source, open_source

_LABEL_EXPECTED_CONDITION = "is_completed IS NOT TRUE OR actual_end_date IS NOT NULL OR updated_date IS NOT NULL"


def validation_suite(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    export: str | None = None,
    conflict_budget: int = MAX_CONFLICTS,
    inputs: Sequence[str] | None = None,
) -> DataFrame:
    """Run six checks on the exported dataset, the source tables and the model's ``inputs``, and publish the results.

    ``export`` is the folder of the CSV export to validate; if omitted, a new export is created. A failed check does
    not raise here, but makes the CLI exit with a non-zero status.
    """
    tables = open_source(spark, source)
    outputs = Outputs(spark, output)
    dataset = with_outcome(
        load_or_export_dataset(tables, export, outputs.folder, as_of)
    )
    tasks = with_position_department(
        get_distinct_tasks(tables, where="department_id IS NOT NULL"), tables
    )
    subtasks = rules.get_subtasks_with_parent(get_distinct_tasks(tables), tables)
    leaking_features = find_leaking_features(inputs or get_feature_names())
    checks = [
        check_unique("one_row_per_task", dataset, "task_id"),
        check_violations(
            "label_complete",
            dataset,
            f"count_if(calculated_overdue IS NULL AND ({_LABEL_EXPECTED_CONDITION}))",
        ),
        check_violations(
            "department_conflicts",
            tasks,
            f"count_if({rules.TASK_DEPARTMENT_RULES['conflicting_dept']})",
            conflict_budget,
        ),
        check_violations(
            "no_orphaned_subtasks",
            subtasks,
            f"count_if({rules.SUBTASK_HIERARCHY_RULES['orphaned_subtasks']})",
        ),
        check_violations(
            "no_leaking_features", spark.range(len(leaking_features)), "count(*)"
        ),
        check_deadline_after_checkpoint(get_eligible_tasks(tables, as_of)),
    ]
    return outputs.table("validation_suite").replace(union_all(checks))
