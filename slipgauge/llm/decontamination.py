"""Detect and remove benchmark contamination in training texts, using only built-in Spark functions.

The benchmark's word windows (n-grams) are broadcast as a hash index. Every position of every text probes the index
map-side, and each hit is verified against the actual words. Only the hits and one small row per text are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. An item's windows are
its runs of ``window`` consecutive words. A shorter item forms one window; an item with no words or null text has none.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.support.expressions import (
    NON_ALPHANUMERIC,
    ascii_lower,
    covered_positions,
    split_words,
    remove_words_at,
)
from slipgauge.llm.support.inputs import select_id_and_text
from slipgauge.operators.frames import union_all
from slipgauge.runtime.workspace import materialize

# Overhead of each word or item id in a broadcast row, excluding its text.
_BYTES_PER_ELEMENT = 24


class BenchmarkIndex:
    """An index of the word windows in a benchmark's items, reusable across corpora.

    If the estimated index size exceeds ``broadcast_bytes``, it is split into shards of that size and the texts are
    scanned once per shard. Duplicate items count once. An item with a null id produces hits but is never listed.
    """

    def __init__(
        self,
        items: DataFrame,
        id_col: str = "item_id",
        text_col: str = "text",
        window: int = 10,
        broadcast_bytes: int = 256 << 20,
    ):
        if window < 1:
            raise ParameterError("a window needs at least one word")
        tokenized = items.select(
            F.col(id_col).alias("item"),
            _normalize_and_split(F.col(text_col)).alias("words"),
        )
        starts = F.sequence(
            F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))
        )
        exploded = tokenized.filter("size(words) > 0").withColumn(
            "start", F.explode(starts)
        )
        windows = exploded.groupBy(F.slice("words", "start", window).alias("window"))
        self._windows = materialize(
            windows.agg(F.sort_array(F.collect_set("item")).alias("items"))
        )

        elements = F.concat("window", F.col("items").cast("array<string>"))
        row_bytes = F.octet_length(
            F.array_join(elements, "")
        ) + _BYTES_PER_ELEMENT * F.size(elements)
        lengths, total_bytes = self._windows.agg(
            F.collect_set(F.size("window")), F.sum(row_bytes)
        ).first()
        self._lengths = sorted(lengths) or [window]
        self._parts = math.ceil((total_bytes or 1) / broadcast_bytes)

    def report(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``id_col``, ``n_words``, ``hit_words`` and ``item_ids`` for every document.

        ``hit_words`` holds the zero-based positions of the words covered by a matching window, and ``item_ids`` lists
        all items containing such a window; both are sorted. A null or empty text has no words. Rows are deduplicated
        by id and text, and a null id is treated like any other id. Other columns are ignored.
        """
        return (
            self._findings(docs, id_col, text_col)
            .drop("digest")
            .withColumnRenamed("id", id_col)
        )

    def remove_documents(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the rows with no hits, preserving all columns. Duplicate rows are kept or dropped together."""
        return self._joined(docs, id_col, text_col, "left_anti").select("row.*")

    def remove_spans(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Remove each matched word and its trailing separators from the text, preserving all rows and columns."""
        cleaned_text = remove_words_at(
            F.col("row")[text_col], F.col("hit_words"), NON_ALPHANUMERIC
        )
        docs_with_hits = self._joined(docs, id_col, text_col, "left")
        return docs_with_hits.select(
            F.col("row").withField(text_col, cleaned_text).alias("row")
        ).select("row.*")

    def _joined(
        self, docs: DataFrame, id_col: str, text_col: str, how: str
    ) -> DataFrame:
        # Materialize the hits so that Spark knows their size and can broadcast a small set instead of shuffling the texts.
        contaminated = self._findings(docs, id_col, text_col).filter(
            "size(hit_words) > 0"
        )
        hits = materialize(contaminated.select("id", "digest", "hit_words"))
        rows = docs.select(F.struct("*").alias("row"))
        doc_id = F.col("row")[id_col]
        doc_text = F.col("row")[text_col].cast("string")
        return rows.join(
            hits,
            doc_id.eqNullSafe(F.col("id")) & (F.xxhash64(doc_text) == F.col("digest")),
            how,
        )

    def _findings(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        texts = select_id_and_text(docs, id_col, text_col)
        tokenized = texts.select(
            "id",
            F.xxhash64("text").alias("digest"),
            _normalize_and_split(F.col("text")).alias("words"),
        )
        scans = [self._scan(tokenized, shard) for shard in range(self._parts)]
        # Materialize the scans sequentially so that only one index shard is in memory at a time.
        hits = union_all(map(materialize, scans)) if self._parts > 1 else scans[0]
        return hits.groupBy("id", "digest", "n_words").agg(
            F.sort_array(covered_positions(F.collect_set("span"))).alias("hit_words"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
        )

    def _scan(self, tokenized: DataFrame, shard: int) -> DataFrame:
        """Return one row per hit in an index shard, plus each text's first position so that clean texts are retained.

        Each position is probed once per distinct window length in the benchmark, of which there is usually only one.
        """
        keyed_windows = self._windows.withColumn(
            "key", self._key(F.col("window"), F.lit(0), F.size("window"))
        )
        shard_windows = keyed_windows.filter(F.pmod("key", F.lit(self._parts)) == shard)

        start, length = F.col("start"), F.col("length")
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
        probes = tokenized.withColumn(
            "length", F.explode(F.lit(self._lengths))
        ).withColumn("start", F.explode(starts))
        keys_match = self._key(F.col("words"), start, length) == F.col("key")
        words_match = F.slice("words", start + 1, length) == F.col("window")
        hits = probes.join(
            F.broadcast(shard_windows), keys_match & words_match, "left"
        ).filter("key IS NOT NULL OR start = 0")
        span_bounds = F.struct(
            start.alias("first_word"), (start + F.size("window") - 1).alias("last_word")
        )
        span = F.when(F.isnotnull("key"), span_bounds)
        return hits.select(
            "id",
            "digest",
            F.size("words").cast("long").alias("n_words"),
            span.alias("span"),
            "items",
        )

    def _key(self, words: Column, start: Column, length: Column) -> Column:
        """Hash ``length`` words into a join key, reading them in place to avoid the copy a slice would make."""
        offsets = range(self._lengths[-1])
        return F.xxhash64(
            *[
                F.when(length > offset, F.get(words, start + offset))
                for offset in offsets
            ]
        )


def _normalize_and_split(text: Column) -> Column:
    return split_words(ascii_lower(text.cast("string")), NON_ALPHANUMERIC)
