"""Joins from tasks to their ancestors in the work hierarchy."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from slipgauge.operators.dedup import deduplicate_links
from slipgauge.operators.joins import resolve_foreign_key, hint_shuffle_if_large
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.sources.schemas import (
    ACTIVITIES,
    GOALS,
    KPIS,
    KSI_GOALS,
    KSIS,
    MILESTONES,
    TASKS,
    Table,
)
from slipgauge.sources.tables import Source, SourceTables, open_source


class HierarchyLevel(NamedTuple):
    """A hierarchy level whose records reference the parent level through the foreign key ``parent_key``."""

    name: str
    table: Table
    parent_key: str | None

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    def nodes(self, tables: SourceTables) -> DataFrame:
        """Return the level's records with their id aliased to :attr:`key` and their parent key, if there is one."""
        return tables.records(
            self.table, f"id AS {self.key}", *filter(None, [self.parent_key])
        )


# Ordered from a task's parent upward. Goals are not a level because a KSI can link to several of them.
LEVELS = (
    HierarchyLevel("major_activity", ACTIVITIES, "kpi_id"),
    HierarchyLevel("kpi", KPIS, "milestone_id"),
    HierarchyLevel("milestone", MILESTONES, "ksi_id"),
    HierarchyLevel("ksi", KSIS, None),
)
LEVEL_TABLES = tuple(level.table for level in LEVELS)


def get_ksi_goal_links(tables: SourceTables) -> DataFrame:
    """Return the distinct ``(ksi_id, goal_id)`` pairs that reference an existing goal."""
    goals = tables.records(GOALS, "id AS goal_id")
    links = tables.records(KSI_GOALS, "ksi_id", "goal_id")
    return resolve_foreign_key(
        links,
        goals,
        "goal_id",
        spread_by="ksi_id",
        hot=tables.hot_keys(KSI_GOALS, "goal_id"),
    ).dropna()


def select_reporting_goals(tables: SourceTables) -> DataFrame:
    """Select the existing goal with the smallest id for each KSI, so that joining goals cannot fan out task rows."""
    return deduplicate_links(get_ksi_goal_links(tables), "ksi_id", "goal_id").select(
        "ksi_id", "goal_id"
    )


def with_ancestors(
    tasks: DataFrame, tables: SourceTables, goals: DataFrame | None = None
) -> DataFrame:
    """Add each ancestor's id and the KSI's entry in ``goals``. Values are null from the first missing ancestor upward.

    The ancestor tables are joined to each other first, so the tasks need only a single join.
    """
    tables.open(*LEVEL_TABLES)
    *lower_levels, top_level = LEVELS
    ancestors = top_level.nodes(tables)
    if goals is not None:
        ancestors = ancestors.join(goals, top_level.key, "left")
    for level in reversed(lower_levels):
        hot_keys = tables.hot_keys(level.table, level.parent_key)
        ancestors = resolve_foreign_key(
            level.nodes(tables),
            hint_shuffle_if_large(ancestors),
            level.parent_key,
            spread_by=level.key,
            hot=hot_keys,
        )
    hot_keys = tables.hot_keys(TASKS, "major_activity_id")
    return resolve_foreign_key(
        tasks,
        hint_shuffle_if_large(ancestors),
        "major_activity_id",
        spread_by="task_id",
        hot=hot_keys,
    )


def hierarchy_join(spark: SparkSession, source: Source) -> DataFrame:
    """Return each task with the major activity, KPI, milestone, KSI and goal that it is reported under."""
    tables = open_source(spark, source)
    enriched = with_ancestors(
        get_distinct_tasks(tables, text=["major_activity_id"]),
        tables,
        select_reporting_goals(tables),
    )
    return enriched.select("task_id", *[level.key for level in LEVELS], "goal_id")


def bridge_pick_one(spark: SparkSession, source: Source) -> DataFrame:
    """Return one goal for each KSI in the bridge table, along with the KSI's number of linked goals."""
    return deduplicate_links(
        open_source(spark, source).raw(KSI_GOALS),
        "ksi_id",
        "goal_id",
        count_as="linked_goals",
    )
