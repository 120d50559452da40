"""LLM training data pipeline: quality filtering, near and substring deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the source table directory. Stages process full texts
of any length and return empty output for empty input. All but the last preserve the input columns. Only ``doc_id``
and ``text`` are read, so other columns may be null and have any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.llm.byte_bpe import ByteBpeTokenizer
from slipgauge.llm.decontamination import BenchmarkIndex
from slipgauge.llm.quality import drop_poor_quality
from slipgauge.llm.queries import (
    ENCODING_VOCABULARY_FILE,
    read_table,
    resolve_tokenizer_path,
    train_quality_model,
)
from slipgauge.llm.simhash import drop_near_duplicates
from slipgauge.llm.substring_dedup import remove_repeated_spans
from slipgauge.llm.support.expressions import WHITESPACE_CHARS
from slipgauge.llm.support.inputs import unique_column_name
from slipgauge.runtime.workspace import supersede


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is treated as empty, and duplicate rows are kept or dropped together. If no document has a training
    label, all documents are kept.
    """
    return drop_poor_quality(docs, train_quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, once even if its row is duplicated.

    All null and empty texts form one cluster. Rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs, shingle=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur earlier in the same text or in a document with a smaller ID, and update ``n_chars``.

    Documents consisting only of duplicate spans are dropped. Null and empty texts and rows with a null ID are left
    unchanged, and duplicate rows have the same spans removed.
    """
    n_removed_col = unique_column_name(docs, "n_removed")
    is_unchanged = F.col(n_removed_col) == 0
    deduped_df = remove_repeated_spans(docs, window=20, count_as=n_removed_col)
    filtered_df = deduped_df.filter(
        is_unchanged | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return filtered_df.withColumn("n_chars", n_chars).drop(n_removed_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, regardless of their ID or number of duplicates.

    Null and empty texts never match.
    """
    return BenchmarkIndex(
        read_table(spark, sf_dir, "benchmark"), window=10
    ).remove_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row. A null or empty text has no tokens."""
    encoded_df = ByteBpeTokenizer.load(
        resolve_tokenizer_path(ENCODING_VOCABULARY_FILE)
    ).encode(docs)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = supersede(docs, stage(spark, docs, sf_dir))
    return docs
