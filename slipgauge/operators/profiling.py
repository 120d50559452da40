"""Duplication and column completeness profiles of a raw table. Each profile takes one scan."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.functions.expressions import aliased_exprs, quoted
from slipgauge.functions.keys import pack_keys
from slipgauge.functions.ratios import percentage

# 2^14 registers give a standard error of 0.8% in a HyperLogLog sketch of a few kilobytes.
_SKETCH_BITS = 14

_FLAGS_PER_MASK = 64

# For these types and for decimals, two values are equal if and only if their string representations are equal.
_STRING_CASTABLE_TYPES = (
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "date",
    "timestamp",
)


def duplication(rows: DataFrame, key: str) -> DataFrame:
    """Return one row of exact counts: ``raw_rows``, ``distinct_ids``, ``distinct_rows`` and ``conflicting_ids``.

    An id conflicts if its rows are not all identical. Apart from the key, string, boolean, exact numeric, date and
    timestamp columns are replaced by a single SHA-256 hash before the shuffle.
    """
    dtypes = {name: dtype for name, dtype in rows.dtypes if name.lower() != key.lower()}
    hashed_dtypes = {
        name: dtype
        for name, dtype in dtypes.items()
        if dtype in _STRING_CASTABLE_TYPES or dtype.startswith("decimal")
    }
    unhashed_cols = [quoted(name) for name in rows.columns if name not in hashed_dtypes]
    versions = (
        pack_keys(rows, key)
        .groupBy(*unhashed_cols, *aliased_exprs(_digest=_row_hash_sql(hashed_dtypes)))
        .agg(*aliased_exprs(_copies="count(*)"))
    )
    id_counts = versions.groupBy(key).agg(
        *aliased_exprs(_copies="sum(_copies)", _versions="count(*)")
    )
    return id_counts.agg(
        *aliased_exprs(
            raw_rows="coalesce(sum(_copies), 0)",
            distinct_ids=f"count({key})",
            distinct_rows="coalesce(sum(_versions), 0)",
            conflicting_ids="count_if(_versions > 1)",
        )
    )


def estimated_duplication(rows: DataFrame, key: str) -> DataFrame:
    """Return one row of exact ``raw_rows`` and approximate ``distinct_ids`` and ``rows_per_id``, without shuffling keys."""
    sketch = f"hll_sketch_agg(xxhash64({key}), {_SKETCH_BITS}) FILTER (WHERE {key} IS NOT NULL)"
    counts = rows.agg(
        *aliased_exprs(
            raw_rows="count(*)",
            distinct_ids=f"least(hll_sketch_estimate({sketch}), count(*))",
        )
    )
    return counts.withColumn("rows_per_id", F.try_divide("raw_rows", "distinct_ids"))


def profile_columns(rows: DataFrame, key: str, created_col: str) -> DataFrame:
    """Return one row per column with its ordinal, data type and null percentage, after deduplicating by ``key``.

    Every row also includes the min and max of the ``created_col`` timestamp, which are null if that column is absent.
    Null flags are packed into bitmasks and shuffled instead of the column values.
    """
    fields = rows.schema.fields
    bit_positions = [
        (f"_nulls_{index // _FLAGS_PER_MASK}", index % _FLAGS_PER_MASK)
        for index in range(len(fields))
    ]
    flags_by_mask: dict[str, list[str]] = {}
    for field, (mask, bit) in zip(fields, bit_positions, strict=True):
        flags_by_mask.setdefault(mask, []).append(
            f"shiftleft(bigint({quoted(field.name)} IS NULL), {bit})"
        )
    masks = {mask: " | ".join(flags) for mask, flags in flags_by_mask.items()}
    created_at = created_col if created_col in rows.columns else "timestamp(NULL)"
    records = (
        pack_keys(
            rows.select(*aliased_exprs(_key=key, _created=created_at, **masks)), "_key"
        )
        .groupBy("_key")
        .agg(
            *aliased_exprs(
                _first="min(_created)",
                _last="max(_created)",
                **{mask: f"first({mask})" for mask in masks},
            )
        )
    )
    totals = records.agg(
        *aliased_exprs(
            total_rows="count(*)",
            nulls="array("
            + ", ".join(
                f"count_if(getbit({mask}, {bit}) = 1)" for mask, bit in bit_positions
            )
            + ")",
            min_created="min(_first)",
            max_created="max(_last)",
        )
    )
    return totals.selectExpr("*", "posexplode(nulls) AS (place, null_rows)").select(
        F.get(F.lit([field.name for field in fields]), "place").alias("column_name"),
        F.expr("place + 1 AS ordinal"),
        F.get(
            F.lit([field.dataType.simpleString() for field in fields]), "place"
        ).alias("data_type"),
        "total_rows",
        "null_rows",
        F.coalesce(percentage("null_rows", "total_rows"), F.lit(0.0)).alias(
            "pct_missing"
        ),
        "min_created",
        "max_created",
    )


def _row_hash_sql(dtypes: Mapping[str, str]) -> str:
    """Build SQL for the SHA-256 of the given columns. Values are length-prefixed so distinct rows serialize differently."""
    # Use epoch microseconds, because local time is ambiguous in the hour that repeats when daylight saving time ends.
    values = [
        f"unix_micros({quoted(name)})" if dtype == "timestamp" else quoted(name)
        for name, dtype in dtypes.items()
    ]
    parts = [
        f"coalesce(concat(octet_length(string({value})), ':', string({value})), '-')"
        for value in values
    ]
    return f"unhex(sha2(concat({', '.join(parts)}), 256))"
