"""Intermediate tables, written to the shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from slipgauge.errors import ConfigurationError
from slipgauge.runtime.files import ManagedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_checkpoint_dir_lock = threading.Lock()
_scratch_tables: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``, and make sure that Spark has a checkpoint folder.

    Only a single-machine session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
                raise ConfigurationError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="slipgauge-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    return _create_managed_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage. Unlike a checkpoint, the table supports column pruning and has a known size.
    """
    folder = _create_managed_folder(rows.sparkSession)
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/rows"
    )
    _scratch_tables[materialized_df] = folder
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`, ignoring any other DataFrames.

    Call this only once no plan will read the tables again.
    """
    for table in tables:
        if folder := _scratch_tables.pop(table, None):
            folder.remove()


def supersede(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, which may depend on ``previous_df``, then release ``previous_df``.

    This lets an iterative job keep only its latest state in storage.
    """
    materialized_df = materialize(rows)
    release_materialized(previous_df)
    return materialized_df


def _create_managed_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(
        spark,
        f"{ensure_checkpoint_dir(spark).rstrip('/')}/slipgauge-{uuid.uuid4().hex}",
    )
    folder.remove_at_exit()
    return folder
