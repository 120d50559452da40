"""Column expressions for word processing, hashing and large literals."""

import base64
import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators, as regex character class contents: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
NON_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII input uses the built-in ``lower``, which is equivalent there and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def split_words(text: Column, separators: str) -> Column:
    """Split text into non-empty words on ``separators``. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{separators}]+"), 0
    )


def covered_positions(spans: Column) -> Column:
    """Expand ``first_word``/``last_word`` spans into distinct positions. Null input yields an empty array."""
    positions = F.flatten(
        F.transform(
            spans, lambda span: F.sequence(span["first_word"], span["last_word"])
        )
    )
    return F.coalesce(F.array_distinct(positions), F.array())


def remove_words_at(text: Column, positions: Column, separators: str) -> Column:
    """Remove the words at the given zero-based positions, along with their trailing separators.

    All other characters are preserved. If ``positions`` is empty or null, the text is returned unchanged.
    """

    def join_remaining_words(words: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: F.get(words, position)),
            "",
        )

    leading_separators = F.regexp_extract(text, f"^[{separators}]*", 0)
    remaining_text = let(
        F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0),
        join_remaining_words,
    )
    return F.when(
        F.size(positions) > 0, F.concat(leading_separators, remaining_text)
    ).otherwise(text)


def array_sha256(values: Column) -> Column:
    """Return the SHA-256 hex digest of an array's values, cast to strings and joined with commas."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def json_literal(value: object, sql_type: str) -> Column:
    """Build a large nested literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(
        F.lit(json.dumps(value, default=lambda raw: base64.b64encode(raw).decode())),
        sql_type,
    )
