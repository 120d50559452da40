"""End-to-end analysis job."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF
from slipgauge.jobs.dataset import DATASET_EXPORT, analytical_dataset
from slipgauge.jobs.quality import AUDIT_TABLE, PROFILE_TABLE
from slipgauge.jobs.risk import publish_training_outputs
from slipgauge.jobs.stages import publish_all, build_run_summary
from slipgauge.model.risk import DEFAULT_BOOSTING_PARAMS, Boosting
from slipgauge.model.training import train_risk_model
from slipgauge.plans.dataset.tasks import delays, with_outcome
from slipgauge.plans.features import diagnostics
from slipgauge.plans.features.checkpoint import build_features, check_features
from slipgauge.plans.features.split import with_split
from slipgauge.plans.indicators import exploration, scorecards
from slipgauge.plans.indicators.tallies import count_dataset_tasks
from slipgauge.plans.quality.audit import audit_counts
from slipgauge.plans.quality.consistency import department_gaps
from slipgauge.plans.quality.profiles import column_profiles
from slipgauge.runtime.session import run_concurrently
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.csv_files import export_csv
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import DATASET, FEATURES
from slipgauge.sources.tables import Source, SourceTables, open_source

StageOutputs = dict[str, list[str]]


def full_analysis_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Run and publish every stage from profiling to model training, building the dataset and fitting the model once.

    Returns each table with its stage and row count. Also writes the dataset's CSV export, the saved model, and the
    model's false positives and false negatives in ``model_error_analysis``.
    """
    tables = open_source(spark, source)
    outputs = Outputs(spark, output)
    dataset = analytical_dataset(spark, tables, outputs.folder, as_of)
    audit_outputs, report_outputs, model_outputs = run_concurrently(
        spark,
        partial(_run_audit_stage, tables, as_of, outputs),
        partial(_run_report_stages, dataset, tables, outputs),
        partial(_run_model_stages, dataset, tables, boosting, outputs),
    )
    return build_run_summary(outputs, audit_outputs | report_outputs | model_outputs)


def _run_audit_stage(
    tables: SourceTables, as_of: date, outputs: Outputs
) -> StageOutputs:
    builders = {
        PROFILE_TABLE: partial(column_profiles, tables),
        AUDIT_TABLE: partial(audit_counts, tables, as_of),
    }
    publish_all(outputs, builders)
    return {"audit": list(builders)}


def _run_report_stages(
    dataset: DataFrame, tables: SourceTables, outputs: Outputs
) -> StageOutputs:
    export_csv(dataset, outputs.path(DATASET_EXPORT))
    tasks_df = with_outcome(dataset)
    counts_df = materialize(count_dataset_tasks(dataset))
    quality_builders = {
        "missing_department_causes": partial(department_gaps, dataset, tables)
    }
    kpi_builders = {
        "org_kpis": partial(scorecards.organisation, counts_df),
        "department_kpis": partial(scorecards.departments, counts_df),
        "top_positions": partial(scorecards.busiest_positions, counts_df),
    }
    eda_builders = {
        "department_overdue_ranking": partial(scorecards.department_ranking, counts_df),
        "status_distribution": partial(exploration.outcome_buckets, tasks_df),
        "planned_vs_unplanned": partial(exploration.planning_comparison, tasks_df),
        "completion_delay": partial(delays, tasks_df),
        "weight_delay_correlation": partial(exploration.weight_against_delay, tasks_df),
    }
    publish_all(outputs, quality_builders | kpi_builders | eda_builders)
    return {
        "dataset": [DATASET.name, *quality_builders],
        "indicators": list(kpi_builders),
        "exploration": list(eda_builders),
    }


def _run_model_stages(
    dataset: DataFrame, tables: SourceTables, boosting: Boosting, outputs: Outputs
) -> StageOutputs:
    features_df = outputs.table(FEATURES.name).replace(
        build_features(tables, labels=dataset), check=check_features
    )
    split_df = with_split(features_df)
    diagnostic_builders = {
        "class_balance": partial(diagnostics.label_shares, split_df),
        "unknown_start_causes": partial(diagnostics.unknown_starts, split_df),
        "start_state_crosstab": partial(diagnostics.outcomes_by_start_state, split_df),
    }
    publish_all(outputs, diagnostic_builders)
    training_result = train_risk_model(features_df, boosting)
    outputs.table("model_error_analysis").replace(
        training_result.errors(), partition_by=["error_kind"]
    )
    return {
        "features": [FEATURES.name, *diagnostic_builders],
        "model": publish_training_outputs(training_result, outputs),
    }
