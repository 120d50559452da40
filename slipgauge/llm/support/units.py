"""Count text units, such as words, across a corpus and sum per-unit values for each text.

The unit table grows with the corpus, so it is never collected in full. Its most frequent rows are broadcast, up to a
size limit. Only occurrences of the remaining units go through a shuffle join, so that join sees only rare keys.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.llm.support.inputs import frequent_key_filter
from slipgauge.llm.support.texts import (
    TextBuffer,
    factorize,
    segment_sums,
    iter_text_blocks,
)
from slipgauge.runtime.session import map_concurrently
from slipgauge.runtime.workspace import materialize

_BLOCK_BYTES = 4 << 20


class UnitExtractor(NamedTuple):
    """An extractor for one unit type. ``cut`` returns the units in a block of texts and each text's offset in them."""

    name: str
    sql_type: str
    cut: Callable[[TextBuffer], tuple[pa.Array, np.ndarray]]


def count_units(texts: DataFrame, extractor: UnitExtractor) -> DataFrame:
    """Count occurrences of each ``unit``: ``seen`` across all texts, ``trained`` across those flagged ``trains``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            occurrences, offsets = extractor.cut(TextBuffer.of(block["text"]))
            codes, uniques = factorize(occurrences)
            train_codes = codes[
                np.repeat(np.asarray(block["trains"]), np.diff(offsets))
            ]
            counts = [
                np.bincount(subset, minlength=len(uniques))
                for subset in (codes, train_codes)
            ]
            yield pa.record_batch([uniques, *counts], ["unit", "seen", "trained"])

    counts = texts.select("text", "trains").mapInArrow(
        count_partition, f"unit {extractor.sql_type}, seen long, trained long"
    )
    return materialize(
        counts.groupBy("unit").agg(
            F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
        )
    )


def sum_unit_values(
    texts: DataFrame, tables: Mapping[UnitExtractor, DataFrame], broadcast_bytes: int
) -> DataFrame:
    """Replace ``text`` with the sums of each lookup table's value columns over the text's units.

    Each table must have a row for every ``unit`` in the texts, with ``seen`` from :func:`count_units` and value
    columns of type double.
    """
    spark = texts.sparkSession
    passthrough_df = texts.drop("text")
    value_cols = {
        extractor: table.drop("unit", "seen").columns
        for extractor, table in tables.items()
    }
    splits = map_concurrently(
        spark,
        lambda table: _split_by_frequency(table, broadcast_bytes),
        tables.values(),
    )
    extractors = list(tables)
    passthrough_cols = passthrough_df.columns
    frequent_broadcast = spark.sparkContext.broadcast(
        [frequent_table for frequent_table, _ in splits]
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            columns = {name: block[name] for name in passthrough_cols}
            for extractor, frequent_table in zip(extractors, frequent_broadcast.value):
                columns |= _sum_frequent_units(
                    TextBuffer.of(block["text"]), extractor, frequent_table
                )
            yield pa.record_batch(columns)

    schema = passthrough_df.schema.toDDL()
    for extractor in extractors:
        schema += (
            "".join(f", {name} double" for name in value_cols[extractor])
            + f", {extractor.name} array<{extractor.sql_type}>"
        )
    # The ids only need to be unique among the materialized rows, so it is safe for a task retry to assign new ones.
    partial_sums = materialize(
        texts.mapInArrow(sum_partition, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    terms = partial_sums.drop(*[extractor.name for extractor in extractors])
    for extractor, (_, rare_df) in zip(extractors, splits):
        occurrences = partial_sums.select(
            "row", F.explode(extractor.name).alias("unit")
        )
        terms = terms.unionByName(
            occurrences.join(rare_df, "unit").drop("unit"), allowMissingColumns=True
        )
    passthrough_aggs = [
        F.any_value(name, True).alias(name) for name in passthrough_cols
    ]
    sum_aggs = [
        F.sum(name).alias(name)
        for table_cols in value_cols.values()
        for name in table_cols
    ]
    return terms.groupBy("row").agg(*passthrough_aggs, *sum_aggs).drop("row")


def _split_by_frequency(table: DataFrame, max_bytes: int) -> tuple[pa.Table, DataFrame]:
    row_bytes = F.octet_length(F.col("unit").cast("string")) + 8 * len(table.columns)
    is_frequent = frequent_key_filter(table, "unit", "seen", row_bytes, max_bytes)
    return table.filter(is_frequent).drop(
        "seen"
    ).toArrow().combine_chunks(), table.filter(~is_frequent).drop("seen")


def _sum_frequent_units(
    texts: TextBuffer, extractor: UnitExtractor, frequent_table: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's partial sums over frequent units, along with a list of its rare units."""
    occurrences, offsets = extractor.cut(texts)
    lookup_indices = (
        pc.index_in(occurrences, frequent_table["unit"])
        .fill_null(len(frequent_table))
        .to_numpy()
    )
    rare_positions = np.flatnonzero(lookup_indices == len(frequent_table))
    value_cols = frequent_table.drop_columns("unit").column_names
    sums = {
        name: segment_sums(
            np.append(frequent_table[name].to_numpy(), 0.0)[lookup_indices], offsets
        )
        for name in value_cols
    }
    return sums | {
        extractor.name: pa.ListArray.from_arrays(
            np.searchsorted(rare_positions, offsets), occurrences.take(rare_positions)
        )
    }
