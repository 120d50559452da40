"""Versioned outputs with atomic commits.

A writer writes a new part folder and then commits a small version file that references it. Readers resolve the latest
version file, so they never see a partial write, and the previous version stays readable until the new one is complete.
Data from earlier runs is never deleted; :meth:`VersionedOutput.unused_parts` lists what a retention job can remove.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from slipgauge.errors import PublicationError
from slipgauge.functions.expressions import aliased_exprs, quoted
from slipgauge.operators.dedup import get_latest_per_key
from slipgauge.operators.skew import estimate_input_bytes
from slipgauge.runtime.files import StoragePath, ManagedFolder
from slipgauge.runtime.workspace import create_scratch_folder

# Snappy, the default codec, barely compresses random ids.
_COMPRESSION = "zstd"

_VERSIONS_DIR = "_versions"
_MAX_CHANGE_PARTS = 8
_COMPACTION_THRESHOLD = 0.25
_RETAINED_VERSIONS = 10

_log = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Version:
    """The manifest of one output version: its part folders and the writer's metadata (``notes``)."""

    number: int
    parts: list[str]
    notes: dict


class VersionedOutput:
    """A folder that stores successive versions of one output. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        # Version numbers are contiguous, so exponential search avoids listing every version a stream has committed.
        upper = 1
        while self._version_file(upper).exists():
            upper *= 2
        number = bisect(
            range(1, upper),
            False,
            lo=upper // 2,
            key=lambda n: not self._version_file(n).exists(),
        )
        return (
            Version(**json.loads(self._version_file(number).read_text()))
            if number
            else None
        )

    def current(self) -> Version:
        """Return the latest committed version, raising :class:`PublicationError` if there is none."""
        version = self.latest()
        if version is None:
            raise PublicationError(f"nothing has been published in {self.folder}")
        return version

    def note(self, name: str) -> object:
        """Return the latest version's metadata value for ``name``, or None."""
        version = self.latest()
        return version.notes.get(name) if version else None

    def draft(
        self, notes: Mapping[str, object] | None = None, extends: Version | None = None
    ) -> Version:
        """Return the next, uncommitted version: the parts of ``extends``, if any, plus a new unwritten part."""
        previous = extends or self.latest()
        number = previous.number + 1 if previous else 1
        return Version(
            number,
            [*(extends.parts if extends else []), _generate_part_name(number)],
            dict(notes or {}),
        )

    def commit(self, version: Version) -> None:
        """Commit a fully written draft as the current version."""
        pending_file = StoragePath(
            self.spark, f"{self.folder}/{_VERSIONS_DIR}/{version.parts[-1]}.pending"
        )
        pending_file.create(json.dumps(asdict(version)))
        if not pending_file.rename_to(self._version_file(version.number)):
            raise PublicationError(
                f"another writer has published version {version.number} in {self.folder}"
            )
        _log.info("published %s", self.paths(version)[-1])

    def paths(self, version: Version) -> list[str]:
        """Return the full paths of a version's parts."""
        return [f"{self.folder}/{part}" for part in version.parts]

    def content_path(self) -> str:
        """Return the data path of a single-part output, or the folder itself if it has no committed version."""
        version = self.latest()
        if version and len(version.parts) > 1:
            raise PublicationError(
                f"{self.folder} has upserted changes and can only be read as a table"
            )
        return self.paths(version)[0] if version else self.folder

    def unused_parts(self) -> list[str]:
        """Return the paths of superseded and orphaned parts, excluding drafts that may still be committed."""
        current = self.current()
        parts = [
            name
            for name in StoragePath(self.spark, self.folder).names()
            if name.startswith("part-")
        ]
        candidates = [
            part for part in parts if int(part.split("-")[1]) <= current.number
        ]
        return [
            f"{self.folder}/{part}"
            for part in sorted(candidates)
            if part not in current.parts
        ]

    def _version_file(self, number: int) -> StoragePath:
        return StoragePath(
            self.spark, f"{self.folder}/{_VERSIONS_DIR}/{number:010d}.json"
        )


class PublishedTable(VersionedOutput):
    """A published Parquet table: one part with all rows, followed by a few parts of upserted changes."""

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._rows(self.current())

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new version, read back from storage.

        ``check`` validates the written rows before the commit. If it raises, the previous version stays current.
        """
        version = self.draft({**(notes or {}), "schema": rows.schema.jsonValue()})
        self._write_part(rows.write.partitionBy(*partition_by), version)
        return self._commit_checked(version, check)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        delete_flag: str | None = None,
        check: Check | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique on ``key``, and return the full table.

        A row whose ``delete_flag`` column is true deletes its key instead; the flag is not part of the table. Only
        the changes are written, and they are compacted every few upserts. Replaying the latest upsert is idempotent.
        """
        upserts_df = (
            rows.filter(f"{delete_flag} IS NOT TRUE").drop(delete_flag)
            if delete_flag
            else rows
        )
        latest = self.latest()
        if latest is None:
            return self.replace(upserts_df, check=check, notes=notes)
        schema = StructType.fromJson(latest.notes["schema"])
        if upserts_df.schema.simpleString() != schema.simpleString():
            raise PublicationError(
                f"the changes do not have the columns of the table in {self.folder}"
            )
        version = self.draft(
            {**(notes or {}), "schema": schema.jsonValue(), "key": list(key)},
            extends=latest,
        )
        metadata_cols = aliased_exprs(
            _version=f"{version.number}L", _deleted=f"{delete_flag or 'false'} IS TRUE"
        )
        self._write_part(
            rows.select(*map(quoted, upserts_df.columns), *metadata_cols).write, version
        )
        if len(version.parts) > 1 + _MAX_CHANGE_PARTS:
            version = self._compacted(version)
        return self._commit_checked(version, check)

    def _compacted(self, version: Version) -> Version:
        """Compact a draft's changes into one part, or rewrite the table if they are large relative to the base."""
        changes = self._changes(version)
        is_rewrite = estimate_input_bytes(
            changes
        ) >= _COMPACTION_THRESHOLD * estimate_input_bytes(self._base(version))
        df, retained_parts = (
            (self._rows(version), []) if is_rewrite else (changes, version.parts[:1])
        )
        compacted = Version(
            version.number,
            [*retained_parts, _generate_part_name(version.number)],
            version.notes,
        )
        self._write_part(
            df.sortWithinPartitions(*version.notes["key"]).write, compacted
        )
        return compacted

    def _write_part(self, writer: DataFrameWriter, draft: Version) -> None:
        writer.parquet(self.paths(draft)[-1], compression=_COMPRESSION)

    def _commit_checked(self, version: Version, check: Check | None) -> DataFrame:
        df = self._rows(version)
        if check:
            check(df)
        self.commit(version)
        return df

    def _rows(self, version: Version) -> DataFrame:
        base = self._base(version)
        if len(version.parts) == 1:
            return base
        changes = self._changes(version)
        join_condition = [
            base[name].eqNullSafe(changes[name]) for name in version.notes["key"]
        ]
        upserts_df = changes.filter("NOT _deleted").drop("_version", "_deleted")
        return base.join(changes, join_condition, "left_anti").unionByName(upserts_df)

    def _base(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(self.paths(version)[0])
            .selectExpr(*map(quoted, schema.names))
        )

    def _changes(self, version: Version) -> DataFrame:
        """Return the latest change for each key since the base part was written."""
        schema = (
            StructType.fromJson(version.notes["schema"])
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        changes = self.spark.read.schema(schema).parquet(*self.paths(version)[1:])
        return get_latest_per_key(changes, version.notes["key"], ["_version"])


class RollingTable(PublishedTable):
    """A table with version retention, for long-running jobs that commit repeatedly.

    Parts written by this instance are deleted once none of its last ``kept_versions`` versions references them, so a
    reader must finish within that many commits.
    """

    def __init__(self, spark: SparkSession, folder: str, kept_versions: int):
        super().__init__(spark, folder)
        self._own_parts: dict[str, ManagedFolder] = {}
        self._recent: deque[Version] = deque(maxlen=max(kept_versions, 1))

    def commit(self, version: Version) -> None:
        super().commit(version)
        self._recent.append(version)
        referenced_paths = {
            path for retained in self._recent for path in self.paths(retained)
        }
        for path in self._own_parts.keys() - referenced_paths:
            self._own_parts.pop(path).remove()

    def _write_part(self, writer: DataFrameWriter, draft: Version) -> None:
        part = ManagedFolder(self.spark, self.paths(draft)[-1])
        self._own_parts[part.path] = part
        writer.mode("append").parquet(part.path, compression=_COMPRESSION)


class Outputs:
    """A job's output folder, with one versioned output per name.

    If no folder is given, results go to a scratch folder that lasts for the lifetime of the application. A stream
    retains the last ``kept_versions`` of the versions it has committed since it started.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        kept_versions: int = _RETAINED_VERSIONS,
    ):
        self.spark = spark
        self._kept_versions = kept_versions
        self.folder = (
            str(folder).rstrip("/") if folder else create_scratch_folder(spark)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, self.path(name))

    def rolling_table(self, name: str) -> RollingTable:
        return RollingTable(self.spark, self.path(name), self._kept_versions)


def _generate_part_name(version_number: int) -> str:
    return f"part-{version_number:010d}-{uuid.uuid4().hex[:12]}"
