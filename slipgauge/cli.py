"""Command-line interface: ``python -m slipgauge COMMAND --source FOLDER [options]``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from slipgauge.catalog import COMMANDS, COMMAND_GROUPS
from slipgauge.errors import SlipgaugeError
from slipgauge.jobs.validation import validation_suite
from slipgauge.runtime.session import build_session
from slipgauge.sources.database import DEFAULT_SLICES, Database, DatabaseTables
from slipgauge.sources.published import Outputs

# Separate exit codes let a scheduler distinguish a job failure from failed data checks, which a retry will not fix.
EXIT_JOB_FAILED = 1
EXIT_CHECKS_FAILED = 3

_MAX_DISPLAY_ROWS = 100

# Parameters that can be set from the CLI. Each command exposes those that appear in its function signature.
_OPTIONS = {
    "source": (
        str,
        "folder of the source tables, a published snapshot, or for batch commands a jdbc: address",
    ),
    "output": (str, "folder to publish into"),
    "as_of": (
        date.fromisoformat,
        "day on which open tasks are judged; today in UTC by default",
    ),
    "export": (str, "folder of the dataset's CSV export"),
    "model": (str, "folder of a saved model"),
    "features": (str, "folder of a published feature table"),
    "department_key": (
        str,
        "department to encode: the task's own department_id, or position_department_id",
    ),
    "extra_tables": (bool, "also copy the saved starts and the position history"),
    "horizon_days": (int, "days from the planned start to the checkpoint"),
    "train_share": (float, "share of the eligible tasks to train on"),
    "threshold": (float, "score from which a task is flagged"),
    "quarters": (int, "number of quarters to test on"),
    "conflict_budget": (int, "number of department conflicts that still passes"),
    "min_tasks": (int, "number of tasks that a group needs to be reported"),
    "count": (int, "length of the list"),
    "penalty": (float, "strength of the shrinkage toward the overall rate, in tasks"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query or job, using each function's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="slipgauge", description="Audit, report on and score work-tracking data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command_fn in COMMANDS.items():
        description = inspect.getdoc(command_fn).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, command_fn)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command_fn = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slipgauge").setLevel(logging.INFO)
    try:
        result_df = _run_command(
            SparkSession.getActiveSession() or build_session(), command_fn, options
        )
    except SlipgaugeError as error:
        print(f"slipgauge: {error}", file=sys.stderr)
        return EXIT_JOB_FAILED
    result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    if command_fn is validation_suite and not result_df.filter("NOT passed").isEmpty():
        return EXIT_CHECKS_FAILED
    return 0


def _add_options(
    parser: argparse.ArgumentParser, command_fn: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(command_fn).parameters
    for name, (arg_type, description) in _OPTIONS.items():
        if name in parameters:
            required = (
                name == "output" or parameters[name].default is inspect.Parameter.empty
            )
            default = datetime.now(UTC).date() if name == "as_of" else argparse.SUPPRESS
            flag = "--" + name.replace("_", "-")
            type_kwargs = (
                {"action": "store_true"} if arg_type is bool else {"type": arg_type}
            )
            parser.add_argument(
                flag,
                **type_kwargs,
                required=required,
                default=default,
                help=description,
            )
    if "output" not in parameters:
        parser.add_argument(
            "--output",
            dest="publish_to",
            metavar="OUTPUT",
            help="folder to publish the result into",
        )
    if command_fn not in COMMAND_GROUPS["Streams"]:
        parser.add_argument(
            "--jdbc-properties",
            type=Path,
            help="JSON file of connection properties, such as user",
        )
        parser.add_argument(
            "--jdbc-slices",
            type=int,
            default=DEFAULT_SLICES,
            help="connections per table",
        )


def _run_command(
    spark: SparkSession, command_fn: Callable[..., DataFrame], options: dict
) -> DataFrame:
    output_dir = options.pop("publish_to", None)
    properties_file = options.pop("jdbc_properties", None)
    num_partitions = options.pop("jdbc_slices", None)
    if num_partitions is not None and options["source"].startswith("jdbc:"):
        properties = json.loads(properties_file.read_text()) if properties_file else {}
        options["source"] = DatabaseTables(
            spark, Database(options["source"], properties), num_partitions
        )
    result_df = command_fn(spark, **options)
    return (
        Outputs(spark, output_dir).table(command_fn.__name__).replace(result_df)
        if output_dir
        else result_df
    )
