"""Jobs that publish, export and refresh the task dataset."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF
from slipgauge.operators.differences import find_changed_keys
from slipgauge.plans.dataset.assembly import build_dataset, check_one_row_per_task
from slipgauge.plans.dataset.hierarchy import get_ksi_goal_links
from slipgauge.runtime.workspace import materialize, release_materialized
from slipgauge.sources.csv_files import export_csv, load_csv
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import DATASET
from slipgauge.sources.tables import Source, SourceTables, open_source

DATASET_EXPORT = "analytical_dataset_csv"


def analytical_dataset(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the one-row-per-task dataset used for KPIs and training, failing if a task is missing or duplicated."""
    tables = open_source(spark, source)
    target_table = Outputs(spark, output).table(DATASET.name)
    return target_table.replace(
        build_dataset(tables, as_of),
        check=partial(check_one_row_per_task, tables=tables),
    )


def dataset_csv_handoff(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export the task dataset as CSV for training and validation, and return the data read back from the export."""
    export_dir = Outputs(spark, output).path(DATASET_EXPORT)
    export_csv(build_dataset(open_source(spark, source), as_of), export_dir)
    return load_csv(spark, export_dir, DATASET)


def load_or_export_dataset(
    tables: SourceTables, export_dir: str | None, output: str | None, as_of: date
) -> DataFrame:
    """Load the CSV dataset from ``export_dir``, or from a new export under ``output`` if no directory is given."""
    if export_dir:
        return load_csv(tables.spark, export_dir, DATASET)
    return dataset_csv_handoff(tables.spark, tables, output, as_of)


def refresh_dataset(
    spark: SparkSession, source: Source, output: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh the published dataset by writing only the inserted, updated and deleted tasks.

    Every task is recomputed and compared, because a label can change with the as-of date alone and bulk edits are not
    recorded in the history. A KSI keeps its goal while that link exists. Returns each task's ``change_kind`` with its
    label and counts in the refreshed table. An interrupted run leaves the previous version current, and a rerun
    completes the refresh.
    """
    tables = open_source(spark, source)
    target_table = Outputs(spark, output).table(DATASET.name)
    dataset = target_table.read()
    changes_df = _changes(
        dataset, build_dataset(tables, as_of, _resolve_ksi_goals(dataset, tables))
    )
    check = partial(check_one_row_per_task, tables=tables)
    if changes_df.isEmpty():
        check(dataset)
    else:
        upsert_df = changes_df.withColumn(
            "is_gone", F.expr("change_kind = 'deleted'")
        ).drop("change_kind")
        dataset = target_table.upsert(
            upsert_df, DATASET.key, delete_flag="is_gone", check=check
        )
    return dataset.join(
        changes_df.select("task_id", "change_kind"), "task_id", "left"
    ).selectExpr(
        "task_id",
        "coalesce(change_kind, 'unchanged') AS change_kind",
        "calculated_overdue",
        "num_subtasks",
        "num_completed_subtasks",
        "num_revisions",
    )


def _resolve_ksi_goals(dataset: DataFrame, tables: SourceTables) -> DataFrame:
    """Return each KSI's current goal in ``dataset`` if it is still linked, otherwise its smallest linked goal ID."""
    current_goals_df = (
        dataset.select("ksi_id", "goal_id")
        .distinct()
        .withColumn("is_chosen", F.lit(True))
    )
    candidates_df = get_ksi_goal_links(tables).join(
        current_goals_df, ["ksi_id", "goal_id"], "left"
    )
    return candidates_df.groupBy("ksi_id").agg(
        F.expr("min_by(goal_id, struct(is_chosen IS NULL, goal_id)) AS goal_id")
    )


def _changes(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return the new row and ``change_kind`` of each changed task. Deleted tasks have only an ID and change kind."""
    new_df = materialize(recomputed_df)
    # Materialize the changed keys so Spark knows their size and can avoid a shuffle in the join when there are few.
    changed_keys_df = materialize(find_changed_keys(existing_df, new_df, "task_id"))
    deleted_df = changed_keys_df.filter("change_kind = 'deleted'")
    changes_df = materialize(
        new_df.join(changed_keys_df, "task_id").unionByName(
            deleted_df, allowMissingColumns=True
        )
    )
    release_materialized(new_df, changed_keys_df)
    return changes_df
