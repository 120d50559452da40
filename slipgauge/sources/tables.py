"""Storage-independent access to the source tables."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError, SchemaError
from slipgauge.functions.keys import pack_keys
from slipgauge.operators.skew import HotKeys
from slipgauge.runtime.files import StoragePath
from slipgauge.runtime.session import map_concurrently
from slipgauge.sources.footers import validate_file_schemas
from slipgauge.sources.published import VersionedOutput
from slipgauge.sources.schemas import (
    DEPARTMENTS,
    FOREIGN_KEYS,
    GOALS,
    HISTORY,
    SOURCE_TABLES,
    Table,
)

# Cap the micro-batch size so that stopping a stream during a backlog loses at most this much work.
_BYTES_PER_BATCH = 256 << 30

# These ids repeat often enough to compress well as strings, and goal selection depends on the sort order of goal ids.
_UNPACKED_TABLES = (DEPARTMENTS, GOALS)


class SourceTables(ABC):
    """The source tables of one run. Each is opened lazily, only once, and validated against its declared schema."""

    # Snapshots are already deduplicated, except for the history table.
    is_snapshot = False

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[Table, DataFrame] = {}
        self._hot_keys: dict[tuple[Table, str], HotKeys] = {}

    @abstractmethod
    def _read(self, table: Table) -> DataFrame:
        """Read all rows and columns of a table from the underlying storage."""

    def open(self, *tables: Table) -> None:
        """Open several tables concurrently, since file listing is slow for large tables."""
        map_concurrently(
            self.spark,
            self.as_stored,
            [table for table in tables if table not in self._opened],
        )

    def as_stored(self, table: Table) -> DataFrame:
        """Return a table as stored, without schema validation."""
        if table not in self._opened:
            self._opened[table] = self._read(table)
        return self._opened[table]

    def raw(self, table: Table) -> DataFrame:
        """Validate a table's schema and return all its rows, including duplicates."""
        return table.check(self.as_stored(table))

    def records(self, table: Table, *columns: str) -> DataFrame:
        """Return a table deduplicated by its key, optionally projected to the given SQL expressions."""
        deduplicated_df = self.without_repeats(table, self.raw(table), table.key)
        return deduplicated_df.selectExpr(*columns) if columns else deduplicated_df

    def without_repeats(
        self, table: Table, df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Deduplicate ``df`` by ``key``. Its rows must map one-to-one to those of ``table``.

        Snapshots skip the shuffle for tables that are already deduplicated.
        """
        return (
            df
            if self.is_snapshot and table != HISTORY
            else df.dropDuplicates(list(key))
        )

    def hot_keys(self, table: Table, column: str) -> HotKeys:
        """Return the hot keys of a raw column, computed once and reused by all joins on that column."""
        return self._hot_keys.setdefault(
            (table, column), HotKeys(self.raw(table), column)
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that matches across runs only if the data is unchanged. Defaults to a random value."""
        return uuid.uuid4().hex

    @cached_property
    def packed(self) -> "SourceTables":
        """A view of these tables with packed ids and foreign keys, for shuffle-heavy plans."""
        return _PackedTables(self)

    @property
    def plain(self) -> "SourceTables":
        """A view of these tables with string ids."""
        return self

    def joinable(self, df: DataFrame, *keys: str) -> DataFrame:
        """Convert the string join keys ``keys`` of ``df`` to the key encoding these tables use."""
        return df


class _PackedTables(SourceTables):
    """Source tables with :func:`pack_keys` applied after validation. Department and goal ids are not packed."""

    def __init__(self, source: SourceTables):
        super().__init__(source.spark)
        self.is_snapshot = source.is_snapshot
        self._source = source

    def _read(self, table: Table) -> DataFrame:
        return self._source.as_stored(table)

    def raw(self, table: Table) -> DataFrame:
        id_cols = () if table in _UNPACKED_TABLES else ("id",)
        fk_cols = [
            fk.column
            for fk in FOREIGN_KEYS
            if fk.child == table and fk.parent not in _UNPACKED_TABLES
        ]
        return pack_keys(self._source.raw(table), *id_cols, *fk_cols)

    @property
    def plain(self) -> SourceTables:
        return self._source.plain

    def joinable(self, df: DataFrame, *keys: str) -> DataFrame:
        return pack_keys(df, *keys)


class FolderTables(SourceTables):
    """Tables stored as ``<table>.parquet`` files or folders, directly in ``folder`` or in a published snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        snapshots = VersionedOutput(spark, folder)
        self.folder = snapshots.content_path()
        self.is_snapshot = self.folder != snapshots.folder
        self._checked: set[Table] = set()

    def _read(self, table: Table) -> DataFrame:
        path = table_path(self.folder, table)
        if not StoragePath(self.spark, path).exists():
            raise SchemaError(f"{table.name}: there is no {path}")
        return self.spark.read.parquet(path)

    def raw(self, table: Table) -> DataFrame:
        """Return all rows of a table after validating the schema of each file.

        Snapshots are written with a single schema, so they skip the per-file validation.
        """
        if table not in self._checked and not self.is_snapshot:
            validate_file_schemas(table, self.as_stored(table))
            self._checked.add(table)
        return super().raw(table)

    def stream(self, table: Table) -> DataFrame:
        """Validate a table's existing files, then read both existing and new files as a stream."""
        if self.is_snapshot:
            raise ParameterError(
                "a snapshot cannot be streamed, as each new version would deliver every row again"
            )
        self.raw(table)
        return read_stream(self.spark, table_path(self.folder, table), table)

    def fingerprint(self) -> str:
        """Hash the paths, sizes and modification times of all source files, without reading their contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([table_path(self.folder, table) for table in SOURCE_TABLES])
        return files.agg(
            F.expr("hex(bit_xor(xxhash64(path, length, modificationTime)))")
        ).first()[0]


Source = str | SourceTables


def open_source(spark: SparkSession, source: Source) -> SourceTables:
    """Open a folder of tables, or return an existing :class:`SourceTables` (such as a database source) unchanged."""
    return source if isinstance(source, SourceTables) else FolderTables(spark, source)


def table_path(folder: str, table: Table) -> str:
    """Return the Parquet path of ``table`` within ``folder``."""
    return f"{folder}/{table.name}.parquet"


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a folder, as a stream with the table's declared schema."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    if StoragePath(spark, path).is_file():
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(table.columns).options(**limit).parquet(path)
