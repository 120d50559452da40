"""Hash-based change detection between two versions of a wide table, without shuffling full rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The default formats would drop the microseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` whose row changed, with a ``change_kind`` of ``inserted``, ``updated`` or ``deleted``.

    Both tables must be unique on ``key`` and have the same columns. Only the key and a SHA-256 of each row are shuffled.
    """
    row_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*after.columns), _TIMESTAMP_FORMAT_OPTIONS), 256)
    )
    joined = before.select(key, row_hash.alias("before")).join(
        after.select(key, row_hash.alias("after")), key, "full"
    )
    change_kind_sql = "CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted' ELSE 'updated' END"
    return joined.filter("NOT before <=> after").selectExpr(
        key, f"{change_kind_sql} AS change_kind"
    )
