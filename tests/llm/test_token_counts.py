"""Test token counts against the ``tokenizers`` library."""

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from slipgauge.errors import ParameterError
from slipgauge.llm.queries import (
    COUNTING_TOKENIZER_FILE,
    document_token_counts,
    resolve_tokenizer_path,
)
from slipgauge.llm.token_counts import count_tokens, load_token_counter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    load_sample_texts,
    make_fuzz_strings,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal


def reference_token_counts(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        (
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def counter():
    return load_token_counter(resolve_tokenizer_path(COUNTING_TOKENIZER_FILE))


def test_edge_case_and_long_texts_match_reference(spark, counter):
    rng = random.Random(0)
    long_pretokens = [
        "a" * 256,
        "a" * 257,
        " " * 5000,
        "".join(rng.choices("abcdefgh語", k=50_000)),
    ]
    unicode_sample = "".join(
        f"{chr(code_point)}a1 "
        for code_point in range(1, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_strings(3000),
        *long_pretokens,
        unicode_sample,
        random_text(rng, 400_000),
    ]
    expected = reference_token_counts(
        resolve_tokenizer_path(COUNTING_TOKENIZER_FILE), texts
    )
    assert_rows_equal(
        count_tokens(make_documents(spark, texts), counter),
        [(doc_id, *counts) for doc_id, counts in enumerate(expected)],
    )


def test_fast_path_excludes_vocab_entries_that_encode_to_multiple_tokens(
    spark, tmp_path
):
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc", "aa"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "a")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(path := tmp_path / "small.json"))

    small_counter = load_token_counter(path)
    assert {
        token for token in small_counter.whole_tokens.to_pylist() if len(token) > 1
    } == {b"bc", b"ab", b"aa"}
    rng = random.Random(1)
    texts = ["abc", "aaa", *["".join(rng.choices("aabc\n", k=30)) for _ in range(300)]]
    expected = [
        (doc_id, *counts)
        for doc_id, counts in enumerate(reference_token_counts(path, texts))
    ]
    assert expected[:2] == [(0, 3, 2), (1, 3, 2)]
    assert_rows_equal(
        count_tokens(make_documents(spark, texts), small_counter), expected
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, counter):
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [(1, "a b"), (1, "a b"), (None, None)]),
        "n_tokens",
    )
    assert_rows_equal(
        count_tokens(docs_df, counter), [(1, 3, 2), (1, 3, 2), (None, 0, 0)]
    )


def test_handles_empty_input(spark, counter):
    assert_rows_equal(count_tokens(make_documents(spark, []), counter), [])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ParameterError, match="only byte-level BPE"):
        load_token_counter(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_document_counts_match_reference(spark, sample_source):
    texts = load_sample_texts(sample_source)
    counts = reference_token_counts(
        resolve_tokenizer_path(COUNTING_TOKENIZER_FILE), texts.values()
    )
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 1024)
        for doc_id, (n_bytes, n_tokens) in zip(texts, counts)
    ]
    assert_rows_equal(document_token_counts(spark, sample_source), expected)
