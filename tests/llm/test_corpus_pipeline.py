"""Tests for the corpus pipeline stages on injected defects and edge-case rows. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from slipgauge.llm.byte_bpe import ByteBpeTokenizer
from slipgauge.llm.queries import ENCODING_VOCABULARY_FILE, resolve_tokenizer_path
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "Which of these ten made up answers is the only right one?"
STAGES = dict(corpus_pipeline.STAGES)


def make_corpus(spark, rows):
    return create_df(
        spark,
        CORPUS_SCHEMA,
        [
            (doc_id, text, None, None, len(text) if text else None)
            for doc_id, text in rows
        ],
    )


def write_source(spark, source_dir, documents=(), labels=()):
    make_corpus(spark, documents).coalesce(2).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    create_df(spark, "doc_id long, quality int", labels).coalesce(1).write.parquet(
        f"{source_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


@pytest.fixture(scope="module")
def unlabelled_source(spark, tmp_path_factory):
    return write_source(spark, tmp_path_factory.mktemp("corpus"))


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    clean_docs = {
        doc_id: random_text(rng, rng.randrange(150, 900)) for doc_id in range(60)
    }
    spam_docs = {
        doc_id: "BUY!! now$$$ " * rng.randrange(20, 200) for doc_id in range(60, 90)
    }
    passage = " ".join(clean_docs[3].split()[10:70])
    prefix = random_text(rng, 200)
    suffix = random_text(rng, 200)
    longest_text = max(clean_docs.values(), key=len)
    injected_docs = {
        100: "WIN!! big### " * 80,
        101: clean_docs[1],
        102: f"{longest_text} w1",
        103: f"{prefix} {passage} {suffix}",
        104: f"{random_text(rng, 400)} {QUESTION} {random_text(rng, 400)}",
    }
    labels = [
        (doc_id, int(doc_id in clean_docs)) for doc_id in (*clean_docs, *spam_docs)
    ]
    source = write_source(
        spark, tmp_path, (clean_docs | spam_docs | injected_docs).items(), labels
    )

    id_to_token = {
        rank: token
        for token, rank in ByteBpeTokenizer.load(
            resolve_tokenizer_path(ENCODING_VOCABULARY_FILE)
        ).ranks.items()
    }
    encoded = corpus_pipeline.run_pipeline(spark, source).collect()
    decoded = {
        row.doc_id: b"".join(map(id_to_token.get, row.token_ids)).decode()
        for row in encoded
    }
    assert decoded == clean_docs | {103: f"{prefix} {suffix}"}
    assert [row.n_tokens for row in encoded] == [len(row.token_ids) for row in encoded]


PASSAGE = random_text(random.Random(1), 30)
VERY_LONG = random_text(random.Random(2), 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, PASSAGE),
    (3, PASSAGE),
    (None, PASSAGE),
    (4, PASSAGE),
    (5, f"{VERY_LONG} {PASSAGE}"),
    (6, QUESTION),
    (None, QUESTION),
]
EXPECTED_ROWS_BY_STAGE = {
    "quality_classifier": EDGE_CASE_ROWS,
    "simhash_near_dedup": [
        EDGE_CASE_ROWS[0],
        *EDGE_CASE_ROWS[3:5],
        *EDGE_CASE_ROWS[6:],
    ],
    "substring_dedup": [*EDGE_CASE_ROWS[:5], (5, f"{VERY_LONG} "), *EDGE_CASE_ROWS[7:]],
    "benchmark_decontamination": EDGE_CASE_ROWS[:7],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, unlabelled_source, name
):
    docs_df = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS),
        "score",
        "n_removed",
        "component_id",
        "hit_words",
        "rows",
    )
    result_df = STAGES[name](spark, docs_df, unlabelled_source)
    assert result_df.dtypes == docs_df.dtypes
    passthrough_values = ["clash"] * (len(docs_df.columns) - 5)
    assert_rows_equal(
        result_df,
        [
            (*row, *passthrough_values)
            for row in make_corpus(spark, EXPECTED_ROWS_BY_STAGE[name]).collect()
        ],
    )


def test_encoding_handles_edge_case_rows_and_conflicting_columns(
    spark, unlabelled_source
):
    docs_df = make_corpus(
        spark, [(1, None), (2, ""), (3, "a"), (3, "a"), (None, " a" * 99_999)]
    )
    encoded_df = STAGES["byte_bpe"](
        spark, with_conflicting_columns(docs_df, "n_tokens"), unlabelled_source
    )
    assert_rows_equal(
        encoded_df.drop("token_ids"), [(1, 0), (2, 0), (3, 1), (3, 1), (None, 99_999)]
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, unlabelled_source, name):
    empty_df = spark.read.parquet(f"{unlabelled_source}/documents.parquet")
    assert_rows_equal(STAGES[name](spark, empty_df, unlabelled_source), [])
