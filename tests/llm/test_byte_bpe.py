"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the original bytes."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from slipgauge.errors import ConfigurationError, ParameterError
from slipgauge.llm.byte_bpe import ByteBpeTokenizer
from slipgauge.llm.queries import (
    ENCODING_VOCABULARY_FILE,
    bpe_round_trip,
    resolve_tokenizer_path,
)
from slipgauge.llm.support.pretokens import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    load_sample_texts,
    make_fuzz_strings,
    sha256,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
# "abc" has a higher merge priority than its component "bc", and "cab" is unreachable through merges.
SMALL_TOKENIZER = ByteBpeTokenizer(
    {
        **BYTE_VOCAB,
        b"abc": 256,
        b"aa": 257,
        b"bc": 258,
        b"aaaa": 259,
        b"cab": 260,
        b"bcbc": 300,
    }
)


def make_reference_encoder(tokenizer: ByteBpeTokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def multilingual() -> ByteBpeTokenizer:
    return ByteBpeTokenizer.load(resolve_tokenizer_path(ENCODING_VOCABULARY_FILE))


def test_edge_case_and_long_texts_round_trip(spark, multilingual):
    rng = random.Random(0)
    long_pretokens = [
        "a" * 256,
        "a" * 257,
        " " * 5000,
        "".join(rng.choices("abcdefgh語", k=50_000)),
    ]
    unicode_sample = "".join(
        f"{chr(codepoint)}a1 "
        for codepoint in range(1, 0x20000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_strings(2000),
        *long_pretokens,
        unicode_sample,
        random_text(rng, 400_000),
    ]
    encoded_df = multilingual.encode(
        make_documents(spark, texts), dictionary_bytes=100_000
    )
    encode = make_reference_encoder(multilingual)
    expected = [
        (doc_id, encode(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        encoded_df.withColumn("decoded", multilingual.decode(F.col("token_ids"))),
        expected,
    )


@pytest.mark.parametrize("dictionary_bytes", [0, 1 << 20])
def test_merge_ties_and_unusual_ranks_with_and_without_dictionary(
    spark, dictionary_bytes
):
    rng = random.Random(1)
    texts = [
        "aaa",
        "cab",
        "ccab",
        "abcbc",
        *["".join(rng.choices("aabc\n", k=30)) for _ in range(300)],
    ]
    actual = dict(
        SMALL_TOKENIZER.encode(
            make_documents(spark, texts), dictionary_bytes=dictionary_bytes
        ).collect()
    )
    assert [actual[doc_id] for doc_id in range(4)] == [
        [257, 97],
        [260],
        [99, 99, 97, 98],
        [256, 258],
    ]
    assert actual == dict(
        enumerate(map(make_reference_encoder(SMALL_TOKENIZER), texts))
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [(1, "aa"), (1, "aa"), (None, "b")]),
        "token_ids",
        "known",
        "gaps",
    )
    assert_rows_equal(
        SMALL_TOKENIZER.encode(docs_df), [(1, [257]), (1, [257]), (None, [98])]
    )


def test_handles_empty_input(spark):
    assert_rows_equal(SMALL_TOKENIZER.encode(make_documents(spark, [])), [])


def test_decode_skips_unknown_ids_and_preserves_invalid_utf8(spark):
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, []), (2, [256, None, 299, -1, 9999, 0xC3])],
    )
    assert_rows_equal(
        ids_df.select("n", SMALL_TOKENIZER.decode(F.col("ids")).alias("bytes")),
        [(0, None), (1, b""), (2, b"abc\xc3")],
    )


def test_rejects_invalid_configuration(monkeypatch):
    with pytest.raises(ParameterError, match="every single byte"):
        ByteBpeTokenizer({b"a": 0})
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(ENCODING_VOCABULARY_FILE)


def test_sample_document_hashes_match_reference(spark, sample_source, multilingual):
    encode = make_reference_encoder(multilingual)
    texts = load_sample_texts(sample_source)
    tokens = {doc_id: encode(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in tokens.items()
    ]
    assert_rows_equal(bpe_round_trip(spark, sample_source), expected)
