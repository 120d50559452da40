"""Test data and helpers for the corpus operators. All texts in this module are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "x",
    "two words",
    "  leading and trailing  \n",
    "It's they're I'LL we've ''s 's 'tis don't'",
    "ÉCOLE École İstanbul ΟΔΟΣ \u212a ß",
    "no\u00a0break\u2003em\u3000wide \x85next\x1cfile\x00nul",
    "数据 处理。日本語のテキスト 👩‍👩‍👧 ½ Ⅷ ٣٤",
    "<|endoftext|> a<|endoftext|><|endoftext|>  b <|endoftext|",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "id row words spans bucket digest start key window items unit trains vector label point x a.b".split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, spread over several partitions."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in (*INTERNAL_COLUMN_NAMES, *extra_cols)}
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_fuzz_strings(count: int, seed: int = 0) -> list[str]:
    """Generate short strings that mix all character classes, contractions and whitespace in random order."""
    fragments = [
        *"ab zs'tremlvd1 2.\n\t'é½\u00a0\u3000語😀",
        "'s",
        "'ll",
        "'re",
        "  ",
        "the",
        "aaa",
        "<|endoftext|>",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def blank_separated(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_corpus_sql(source_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
            if (path := Path(source_dir, f"{name}.parquet")).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def load_sample_texts(source_dir: str) -> dict[int, str]:
    return dict(
        zip(
            *run_corpus_sql(source_dir, "SELECT doc_id, text FROM documents")
            .to_pydict()
            .values()
        )
    )
