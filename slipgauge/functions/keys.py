"""Compact binary encoding of string IDs to reduce shuffle size.

IDs make up most of a shuffled row, and random hex digits barely benefit from shuffle compression. A canonical
lowercase UUID is encoded as 16 bytes. Any other string is cast to binary, with a prefix byte if it is 16 bytes or
longer, so the encoding is collision-free and reversible. It does not preserve sort order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.functions.expressions import quoted

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
# Start position (1-based) and length, in bytes, of each hyphen-separated group.
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def pack_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Encode the string columns in ``key_cols`` as binary, leaving other types unchanged."""
    string_cols = [
        name for name, dtype in df.dtypes if name in key_cols and dtype == "string"
    ]
    return df.withColumns(
        {name: _pack_key(F.col(quoted(name))) for name in string_cols}
    )


def unpack_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Decode the packed ``key_cols`` back to their original strings."""
    return df.withColumns({name: _unpack_key(F.col(quoted(name))) for name in key_cols})


def _pack_key(key: Column) -> Column:
    return (
        F.when(key.rlike(_UUID_PATTERN), F.unhex(F.replace(key, F.lit("-"))))
        .when(F.octet_length(key) < _UUID_BYTES, key.cast("binary"))
        .otherwise(F.concat(F.lit(b"\0"), key.cast("binary")))
    )


def _unpack_key(key: Column) -> Column:
    hex_groups = [
        F.hex(F.substring(key, start, length)) for start, length in _UUID_GROUPS
    ]
    return (
        F.when(F.length(key) == _UUID_BYTES, F.lower(F.concat_ws("-", *hex_groups)))
        .when(F.length(key) < _UUID_BYTES, key.cast("string"))
        .otherwise(F.substr(key, F.lit(2)).cast("string"))
    )
