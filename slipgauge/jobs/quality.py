"""Jobs that publish the source profile, the data quality audit and the feature leakage audit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF
from slipgauge.jobs.stages import publish_all
from slipgauge.plans.features import leakage
from slipgauge.plans.features.checkpoint import feature_table
from slipgauge.plans.quality.audit import audit_counts
from slipgauge.plans.quality.profiles import column_profiles
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.published import Outputs
from slipgauge.sources.tables import Source, open_source

PROFILE_TABLE = "source_profile_report"
AUDIT_TABLE = "data_quality_audit"
LEAKAGE_AUDIT_TABLE = "feature_leakage_audit"
LEAKAGE_TASKS_TABLE = "feature_leakage_tasks"


def source_profile_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the data type and null rate of every column in the current-state tables, to show which are usable."""
    return (
        Outputs(spark, output)
        .table(PROFILE_TABLE)
        .replace(column_profiles(open_source(spark, source)))
    )


def data_quality_audit(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the counts of all audits: duplicates, assignments, dates, the overdue flag, departments and parents.

    Findings never fail this job; use the validation job for a pass/fail result.
    """
    return (
        Outputs(spark, output)
        .table(AUDIT_TABLE)
        .replace(audit_counts(open_source(spark, source), as_of))
    )


def feature_leakage_audit(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the count and overdue rate of tasks whose features leak information from after their checkpoint.

    The checks cover tasks that, at the checkpoint, were not yet recorded, were already completed, had no time left,
    or had a different deadline, start state or workload. Affected tasks are listed in ``feature_leakage_tasks``.
    Findings never fail this job.
    """
    tables = open_source(spark, source)
    outputs = Outputs(spark, output)
    checks_df = materialize(
        leakage.run_leakage_checks(feature_table(spark, tables, as_of), tables)
    )
    builders = {
        LEAKAGE_TASKS_TABLE: lambda: leakage.get_affected_tasks(checks_df),
        LEAKAGE_AUDIT_TABLE: lambda: leakage.build_leakage_report(checks_df),
    }
    publish_all(outputs, builders)
    return outputs.table(LEAKAGE_AUDIT_TABLE).read()
