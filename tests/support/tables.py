"""Helpers for generating and writing small source tables. All rows and names are synthetic test data."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slipgauge.sources import schemas
from slipgauge.sources.schemas import (
    EXTRA_TABLES,
    POSITION_HISTORY,
    SOURCE_TABLES,
    Table,
)

RowsByTable = Mapping[Table, Sequence[dict]]

EDGE_CASE_TEXTS = (
    "",
    " ",
    "  padded  ",
    "NULL",
    "007",
    "#1",
    'a "quoted", comma',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends in a break\r\n",
    "café",
    "café",
    "期限 \U0001f4c5",
    "long " * 1500,
)

_STATUSES = (
    *["completed"] * 8,
    "in_progress",
    "in_progress",
    "not_started",
    "cancelled",
    "Completed",
    "completed ",
)


def write_rows(path: Path, table: Table, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_tables(source_dir: Path, rows_by_table: RowsByTable) -> str:
    """Write every source table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in (*SOURCE_TABLES, *EXTRA_TABLES):
        write_rows(
            source_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(source_dir)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from whitespace-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def generate_messy_rows(seed: int = 7, tasks: int = 400) -> dict[Table, list[dict]]:
    """Generate tables with nulls, orphaned foreign keys, duplicate names, ties and boundary dates.

    The data is skewed: about a third of the values in each foreign key reference the first parent, and about a third
    of the rows in each table are duplicates of a single record.
    """
    generator = _RowGenerator(seed)
    sizes = {
        "goal": 4,
        "ksi": 8,
        "milestone": 12,
        "kpi": 25,
        "activity": 40,
        "dept": 7,
        "position": 30,
        "user": 14,
    }
    ids = {
        entity: [f"{entity}-{i}" for i in range(size)]
        for entity, size in {**sizes, "task": tasks}.items()
    }

    def make_records(entity: str, **foreign_keys: str) -> list[dict]:
        return [
            {
                "id": key,
                "created_date": generator.maybe(generator.moment(generator.day())),
            }
            | {
                column: generator.link(ids[parent])
                for column, parent in foreign_keys.items()
            }
            for key in ids[entity]
        ]

    department_names = ["Ops", "Ops", "ops", "Ops ", None, "Data", "Équipe"]
    position_names = [
        None,
        "clerk",
        "Clerk",
        "Ａ",
        "\U0001f4c5",
        *[f"Role {i}" for i in range(20)],
    ]
    task_rows = [
        row | generator.task()
        for row in make_records(
            "task",
            major_activity_id="activity",
            position_id="position",
            department_id="dept",
        )
    ]
    ksi_rows = make_records("ksi", department_id="dept")
    tables = {
        schemas.TASKS: task_rows,
        schemas.HISTORY: [
            generator.save(i, generator.favouring_first(task_rows), ids["position"])
            for i in range(4 * tasks)
        ],
        schemas.SUBTASKS: [
            generator.subtask(i, generator.favouring_first(task_rows))
            for i in range(tasks // 2)
        ],
        schemas.ACTIVITIES: make_records("activity", kpi_id="kpi"),
        schemas.KPIS: make_records("kpi", milestone_id="milestone", goal_id="goal"),
        schemas.MILESTONES: make_records("milestone", ksi_id="ksi"),
        schemas.KSIS: [
            row | {"ksi_name": name}
            for row in ksi_rows
            for name in ("first version", "second version")
        ],
        schemas.KSI_GOALS: [
            {
                "ksi_id": generator.link(ids["ksi"]),
                "goal_id": generator.link(ids["goal"]),
            }
            for _ in range(24)
        ],
        schemas.GOALS: [
            row | {"goal_name": generator.maybe("Grow")} for row in make_records("goal")
        ],
        schemas.DEPARTMENTS: [
            row | {"department_name": name}
            for row, name in zip(make_records("dept"), department_names, strict=True)
        ],
        schemas.POSITIONS: [
            row | {"position_name": generator.choice(position_names)}
            for row in make_records("position", department_id="dept", user_id="user")
        ],
        schemas.USERS: [
            row | {"is_active": generator.choice([True, True, False, None])}
            for row in make_records("user", current_position_id="position")
        ],
    }
    tables_with_duplicates = {
        table: generator.with_copies(rows) for table, rows in tables.items()
    }
    start_date_rows = [
        generator.saved_start(history_row)
        for history_row in tables[schemas.HISTORY][20:]
    ]
    position_history_rows = [
        generator.position_save(i, ids["position"], ids["user"]) for i in range(tasks)
    ]
    return tables_with_duplicates | {
        schemas.SAVED_STARTS: generator.with_copies(start_date_rows),
        POSITION_HISTORY: generator.with_copies(position_history_rows),
    }


class _RowGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.06) -> object:
        return None if self.random() < null_probability else value

    def favouring_first(self, options: Sequence) -> object:
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def link(self, parent_ids: Sequence[str]) -> str | None:
        return self.maybe(
            f"gone-{self.randrange(3)}"
            if self.random() < 0.06
            else self.favouring_first(parent_ids)
        )

    def day(self) -> date:
        return date(2026, 7, 1) - timedelta(
            days=self.choice([1, 7]) * self.randint(-2, 70)
        )

    def near(self, base_date: date | None, days_before: int, days_after: int) -> date:
        return (base_date or self.day()) + timedelta(
            days=self.randint(-days_before, days_after)
        )

    def moment(self, base_date: date) -> datetime:
        offset = self.choice(
            [
                0,
                0,
                1,
                -1,
                self.randrange(86_400_000_000),
                self.randrange(86_400_000_000),
            ]
        )
        return datetime.combine(base_date, time(), UTC) + timedelta(microseconds=offset)

    def task(self) -> dict:
        start = self.day()
        end = self.near(start, 2, 30)
        values = {
            "task_name": self.choice(EDGE_CASE_TEXTS),
            "start_date": start,
            "end_date": end,
            "actual_start_date": self.maybe(self.near(start, 3, 10), 0.25),
            "actual_end_date": self.maybe(self.near(end, 9, 9), 0.3),
            "status": self.choice(_STATUSES),
            "is_overdue": self.random() < 0.2,
            "weight": Decimal(self.choice([0, self.randrange(5000)])) / 100,
            "is_planned": self.random() < 0.7,
            "derived_from_cross_department_assignment_id": self.maybe("request", 0.8),
            "updated_date": self.moment(self.near(end, 1, 2)),
        }
        return {name: self.maybe(value) for name, value in values.items()}

    def save(self, history_id: int, task: dict, positions: Sequence[str]) -> dict:
        return {
            "history_id": history_id,
            "history_relation_id": self.link([task["id"]]),
            "history_date": self.moment(self.near(task["start_date"], -4, 10)),
            "history_type": self.choice("+~~~~~~-"),
            "status": self.choice(
                [
                    task["status"],
                    task["status"],
                    task["status"],
                    "on_hold",
                    "deleted",
                    None,
                ]
            ),
            "end_date": self.choice(
                [
                    task["end_date"],
                    task["end_date"],
                    self.near(task["end_date"], 2, 2),
                    None,
                ]
            ),
            "position_id": self.choice([task["position_id"], self.link(positions)]),
        }

    def saved_start(self, history_row: dict) -> dict:
        start = self.maybe(self.near(history_row["history_date"].date(), 9, 4), 0.4)
        return {"history_id": history_row["history_id"], "actual_start_date": start}

    def position_save(
        self, history_id: int, positions: Sequence[str], users: Sequence[str]
    ) -> dict:
        return {
            "history_id": history_id,
            "history_relation_id": self.link(positions),
            "history_date": self.moment(self.day()),
            "history_type": self.choice("+~~~~~~-"),
            "user_id": self.link(users),
        }

    def subtask(self, index: int, task: dict) -> dict:
        return {
            "id": f"subtask-{index}",
            "task_id": self.link([task["id"]]),
            "status": self.maybe(self.choice(_STATUSES)),
            "start_date": self.maybe(self.near(task["start_date"], 1, 5)),
            "end_date": self.maybe(self.near(task["end_date"], 5, 1)),
            "created_date": self.maybe(self.moment(self.day())),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 3)
        rows_with_duplicates += [rows[-1]] * (len(rows_with_duplicates) // 2)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates
