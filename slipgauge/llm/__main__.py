"""CLI entry point: ``python -m slipgauge.llm COMMAND --source FOLDER [--output FOLDER]``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from slipgauge.errors import SlipgaugeError
from slipgauge.llm import queries
from slipgauge.runtime.session import build_session
from slipgauge.sources.published import Outputs

COMMANDS = (
    queries.url_verdicts,
    queries.document_licenses,
    queries.document_quality,
    queries.language_model_scores,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.embedding_link_recall,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="slipgauge.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        description = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            query.__name__, help=description, description=description
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument("--output", help="folder to publish the result into")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.query(spark, args.source)
        if args.output:
            result = (
                Outputs(spark, args.output).table(args.query.__name__).replace(result)
            )
    except SlipgaugeError as error:
        print(f"slipgauge: {error}", file=sys.stderr)
        return 1
    result.show(truncate=40)
    return 0


if __name__ == "__main__":
    sys.exit(main())
