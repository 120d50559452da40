"""Score texts by their likelihood under a language model trained on the corpus.

The model is byte-level context-tree weighting (:mod:`slipgauge.llm.context_tree`), with a smoothed word unigram model
as a baseline. Both are fitted on counts from all the training texts, after ASCII lowercasing.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.llm.context_tree import byte_ngram_extractor, with_code_lengths
from slipgauge.llm.support.inputs import repartition_small_input
from slipgauge.llm.support.texts import TextBuffer
from slipgauge.llm.support.units import UnitExtractor, count_units, sum_unit_values
from slipgauge.runtime.session import run_concurrently
from slipgauge.runtime.workspace import supersede


def score_texts(
    docs: DataFrame,
    trains: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    depth: int = 4,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score the full text of every row.

    Returns ``id_col``, ``held_out`` and the following columns:

    - ``score``: the log10 probability of the text and its end-of-text marker, given ``depth`` bytes of context;
    - ``bits_per_byte``: the code length divided by the byte count, with the end-of-text marker counted as one byte;
    - ``n_tokens``: the number of words, split on ASCII whitespace, plus one end-of-text token;
    - ``n_known`` and ``train_tokens``: how many of those tokens occur in training, and the total training token count;
    - ``base_score``: the log10 probability under the unigram model, with add-one smoothing and an "unknown" token.

    ``broadcast_bytes`` limits how much of each model is broadcast, and does not affect the scores.

    A null text is treated as empty and still has an end-of-text marker. A null ``trains`` means held out. With no
    training rows, each byte costs 8 bits and ``base_score`` is 0. Duplicate rows are trained on and returned once per
    occurrence, and ids may be null. Other columns are ignored, and empty input produces empty output.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    columns = {
        "id": F.col(id_col),
        "trains": trains.eqNullSafe(True),
        "n_bytes": F.octet_length(text),
        "text": text,
    }
    texts = repartition_small_input(
        docs.select(*[column.alias(name) for name, column in columns.items()])
    )
    ngram_extractor = byte_ngram_extractor(depth)
    token_extractor = UnitExtractor("tokens", "binary", _extract_tokens)
    code_lengths, (unigrams, train_tokens) = run_concurrently(
        docs.sparkSession,
        lambda: _fit_context_tree_model(count_units(texts, ngram_extractor), depth),
        lambda: _fit_unigram_model(count_units(texts, token_extractor)),
    )
    return sum_unit_values(
        texts,
        {ngram_extractor: code_lengths, token_extractor: unigrams},
        broadcast_bytes,
    ).select(
        F.col("id").alias(id_col),
        (~F.col("trains")).alias("held_out"),
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-math.log10(2) * F.col("bits")).alias("score"),
        (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _extract_tokens(texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty end-of-text token."""
    words = texts.lowered().words()
    starts = np.insert(words.starts, words.bounds[1:], words.starts[words.bounds[1:]])
    return words._replace(starts=starts).values().cast(
        pa.binary()
    ), words.bounds + np.arange(len(words.bounds))


def _fit_context_tree_model(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length of each byte given its context."""
    return supersede(counts, with_code_lengths(counts, depth))


def _fit_unigram_model(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each token's contribution to the per-text metrics, and the total training token count."""
    is_known = F.col("trained") > 0
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(is_known)
    ).first()
    contributions = {
        "n_tokens": F.lit(1.0),
        "n_known": is_known.cast("double"),
        "base_score": F.log10((F.col("trained") + 1) / (train_tokens + vocab_size + 1)),
    }
    return counts.withColumns(contributions).drop("trained"), train_tokens
