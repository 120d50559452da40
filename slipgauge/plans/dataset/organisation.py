"""Joins from tasks to their position, department and employee.

Department and employee are always resolved through the task's position. The task's own department is mostly empty
and is never used, even as a fallback, so that all reports attribute work consistently.
"""

from pyspark.sql import DataFrame, SparkSession

from slipgauge.operators.joins import lookup_join, resolve_foreign_key
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.sources.schemas import DEPARTMENTS, POSITIONS, TASKS, USERS
from slipgauge.sources.tables import Source, SourceTables, open_source


def get_positions(tables: SourceTables) -> DataFrame:
    """Return one row per position with the unvalidated foreign keys ``position_department_id`` and ``holder_id``."""
    foreign_keys = ("department_id AS position_department_id", "user_id AS holder_id")
    return tables.records(
        POSITIONS, "id AS position_id", "position_name", *foreign_keys
    )


def get_positions_with_department(tables: SourceTables) -> DataFrame:
    """Return :func:`get_positions` with ``department_id`` and ``department_name``, null unless the department exists."""
    departments = tables.records(DEPARTMENTS, "id AS department_id", "department_name")
    positions = get_positions(tables).selectExpr(
        "*", "position_department_id AS department_id"
    )
    hot_keys = tables.hot_keys(POSITIONS, "department_id")
    return resolve_foreign_key(
        positions, departments, "department_id", spread_by="position_id", hot=hot_keys
    )


def with_employee(positions: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``employee_id`` and ``is_active`` to positions, null unless the holder is an existing user."""
    users = tables.records(USERS, "id AS employee_id", "is_active")
    keyed_positions = positions.selectExpr("*", "holder_id AS employee_id")
    return resolve_foreign_key(
        keyed_positions,
        users,
        "employee_id",
        spread_by="position_id",
        hot=tables.hot_keys(POSITIONS, "user_id"),
    )


def join_position_attributes(
    tasks: DataFrame,
    position_attrs: DataFrame,
    tables: SourceTables,
    spread_by: str = "task_id",
) -> DataFrame:
    """Add the columns of ``position_attrs``, which has one row per ``position_id``, to each task."""
    return lookup_join(
        tasks,
        position_attrs,
        "position_id",
        spread_by=spread_by,
        hot=tables.hot_keys(TASKS, "position_id"),
    )


def with_position_department(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``position_department_id`` from the task's position, whether or not that department exists."""
    return join_position_attributes(
        tasks,
        get_positions(tables).select("position_id", "position_department_id"),
        tables,
    )


def with_department_name(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Add the ``department_name`` that each task is reported under."""
    return join_position_attributes(
        tasks,
        get_positions_with_department(tables).select("position_id", "department_name"),
        tables,
    )


def with_organisation(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Add the id and name of each task's position and department, and its ``employee_id``, null where missing."""
    org_lookup = with_employee(get_positions_with_department(tables), tables).select(
        "position_id",
        "position_name",
        "department_id",
        "department_name",
        "employee_id",
    )
    hot_keys = tables.hot_keys(TASKS, "position_id")
    return resolve_foreign_key(
        tasks.drop("department_id"),
        org_lookup,
        "position_id",
        spread_by="task_id",
        hot=hot_keys,
    )


def org_join(spark: SparkSession, source: Source) -> DataFrame:
    """Return each task with the department, position and employee that it is reported under."""
    tables = open_source(spark, source)
    enriched = with_organisation(
        get_distinct_tasks(tables, text=["position_id"]), tables
    )
    return enriched.select(
        "task_id",
        "department_id",
        "department_name",
        "position_id",
        "position_name",
        "employee_id",
    )
