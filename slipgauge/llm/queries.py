"""Queries that run the corpus operators with production settings on a directory of tables.

The directory holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Long outputs are returned as SHA-256
digests, which are enough to audit a run or compare two runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.errors import ConfigurationError
from slipgauge.llm.byte_bpe import ByteBpeTokenizer
from slipgauge.llm.decontamination import BenchmarkIndex
from slipgauge.llm.embedding_dedup import cluster_by_embedding
from slipgauge.llm.embedding_recall import compute_link_recall
from slipgauge.llm.license_templates import PHRASE
from slipgauge.llm.licenses import scan_licenses
from slipgauge.llm.lm_scoring import score_texts
from slipgauge.llm.quality import (
    ACCEPTANCE_THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from slipgauge.llm.simhash import cluster_by_simhash
from slipgauge.llm.substring_dedup import remove_repeated_spans
from slipgauge.llm.support.expressions import (
    WHITESPACE_CHARS,
    array_sha256,
    split_words,
)
from slipgauge.llm.token_counts import count_tokens, load_token_counter
from slipgauge.llm.url_filter import ALLOW, BLOCK, ListedRule, classify_urls, mine_rules

ENCODING_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Manually curated allow/block rules by domain and path prefix.
LISTED_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            f"name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return Path(directory, filename)


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to token ids, decode them again, and return digests of the ids and the decoded text."""
    tokenizer = ByteBpeTokenizer.load(
        resolve_tokenizer_path(ENCODING_VOCABULARY_FILE, tokenizer_dir)
    )
    token_ids = F.col("token_ids")
    return tokenizer.encode(read_table(spark, source, "documents")).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        array_sha256(token_ids).alias("ids_sha256"),
        F.sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block every page. Pages are unlabeled, so listed-rule matches serve as labels for rule mining."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    listed_verdicts = classify_urls(pages, LISTED_RULES)
    labeled_urls = listed_verdicts.select(
        "url", F.when(F.isnotnull("rule"), F.col("verdict") == BLOCK).alias("blocked")
    )
    return classify_urls(pages, LISTED_RULES, mine_rules(labeled_urls)).drop("url")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and return a digest of what remains."""
    deduplicated = remove_repeated_spans(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "kept", split_words(F.col("text"), WHITESPACE_CHARS)
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which benchmark items they match."""
    index = BenchmarkIndex(read_table(spark, source, "benchmark"))
    return index.report(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        array_sha256(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document, and flag documents that exceed the context window."""
    counter = load_token_counter(
        resolve_tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    )
    counts = count_tokens(read_table(spark, source, "documents"), counter)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    return score_texts(read_table(spark, source, "documents"), trains=_fold(7) != 2)


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate cluster of every document."""
    clusters = cluster_by_simhash(read_table(spark, source, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Label every document with its detected licenses, and report the positions of base phrase matches."""
    scan_results = scan_licenses(read_table(spark, source, "documents"))
    return scan_results.withColumn(
        "base", F.filter("passages", lambda passage: passage["kind"] == PHRASE)
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"),
        F.array_max("base.first_word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.col("coverage").alias("score"),
    )


def train_quality_model(docs: DataFrame, source: str) -> QualityModel:
    """Fit the quality classifier on the labels from four of five folds."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, source, "labels").filter(_fold(5) != 0)
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score the quality of every document. Labels of ``held_out`` documents are excluded from training."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality_model(docs, source)).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster vectors linked by a cosine similarity of at least 0.9, and flag one representative per cluster."""
    return cluster_by_embedding(read_table(spark, source, "embeddings"))


def embedding_link_recall(spark: SparkSession, source: str) -> DataFrame:
    """Measure the link recall of the cell-based search against a brute-force search for every 50th vector."""
    vectors = read_table(spark, source, "embeddings")
    return compute_link_recall(
        vectors, cluster_by_embedding(vectors), is_query=F.col("vec_id") % 50 == 0
    )


def _fold(n_folds: int) -> Column:
    """Assign each document to a fold by hashing its id, so assignments stay stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
