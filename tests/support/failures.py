"""Fault injection helpers for running jobs."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from slipgauge.sources.published import VersionedOutput


@contextmanager
def stopped_at_commit(output_name: str, *, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the named output is committed, and assert that the enclosed job raises."""
    original_commit = VersionedOutput.commit

    def failing_commit(output, version):
        is_target = Path(output.folder).name == output_name
        if after or not is_target:
            original_commit(output, version)
        if is_target:
            raise RuntimeError("stopped for the test")

    with patch.object(VersionedOutput, "commit", failing_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def executors_lost(
    spark: SparkSession, times: int, seconds_apart: float
) -> Iterator[None]:
    """Simulate executor loss by periodically dropping shuffle output and cached blocks while the enclosed job runs."""
    java_context = spark.sparkContext._jsc
    finished = threading.Event()

    def simulate_executor_loss() -> None:
        for _ in range(times):
            if finished.wait(seconds_apart):
                return
            spark_env = java_context.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        try:
            yield
        finally:
            finished.set()
        future.result()
