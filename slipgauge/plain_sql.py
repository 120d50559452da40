"""Reference SQL implementations of the queries.

A ``NAME.sql`` file next to a query's code defines its expected result in straightforward, unoptimised DuckDB SQL.
The tests compare the Spark results against these statements. A statement can include another one as ``${NAME}``.
"""

from collections.abc import Sequence
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names(extra_dirs: Sequence[Path] = ()) -> set[str]:
    """Return the names of all SQL statements in the package and in ``extra_dirs``."""
    return set(_find_sql_files(extra_dirs))


def load_statement(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Load the statement called ``name``, inlining any referenced statements as subqueries."""
    template = Template(_find_sql_files(extra_dirs)[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            ref: f"(\n{load_statement(ref, extra_dirs)})"
            for ref in template.get_identifiers()
        }
    )


def _find_sql_files(extra_dirs: Sequence[Path]) -> dict[str, Path]:
    return {
        path.stem: path
        for directory in (_PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
