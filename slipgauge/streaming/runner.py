"""Helpers for starting and managing streaming queries."""

import threading
from collections.abc import Callable
from contextlib import ExitStack, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slipgauge.sources.published import Outputs

# Use RocksDB because state holds an entry for every id ever seen and would not fit in the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_session_conf_lock = threading.Lock()


def start(
    writer: DataStreamWriter, outputs: Outputs, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume the query that maintains the output ``name``.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it processes all available data and
    stops. State is stored in RocksDB unless the session overrides it. The session config is restored afterwards.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", outputs.path(f"_checkpoints/{name}")
    )
    conf = outputs.spark.conf
    with _session_conf_lock:
        unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_STORE_CONF[key])
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def close_on_termination(resources: ExitStack, query: StreamingQuery) -> StreamingQuery:
    """Take ownership of ``resources`` and close them when ``query`` terminates for any reason. Return the query."""
    owned_resources = resources.pop_all()

    def await_and_close() -> None:
        with owned_resources, suppress(StreamingQueryException):
            query.awaitTermination()

    threading.Thread(target=await_and_close, daemon=True).start()
    return query


def computed_once(
    write: Callable[[DataFrame], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap an idempotent writer as a ``foreachBatch`` function that persists each batch to avoid recomputing it."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            write(batch_df)
        finally:
            batch_df.unpersist()

    return write_batch
