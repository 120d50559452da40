"""Helpers for listing the scratch directories that jobs leave in the checkpoint directory."""

from pathlib import Path

from pyspark.sql import SparkSession


def list_scratch_folders(spark: SparkSession) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("slipgauge-*"))
