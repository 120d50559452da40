"""Per-file schema validation for Parquet tables.

Spark infers a table's schema from a single file and reads columns missing from other files as null. That would silently
corrupt the results, so all file footers are read on the executors first.
"""

import math
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.runtime.session import map_concurrently
from slipgauge.sources.schemas import Table

_FILES_PER_TASK = 100


def validate_file_schemas(table: Table, df: DataFrame) -> None:
    """Raise :class:`~slipgauge.errors.SchemaError` with the file path if an input file of ``df`` violates the schema."""
    spark, files = df.sparkSession, df.inputFiles()

    def validate_file(file: str) -> None:
        partition_dtypes = {
            name: dtype for name, dtype in df.dtypes if f"/{name}=" in file
        }
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file))
        table.check_types(
            dict(spark.read.parquet(escaped_path).dtypes) | partition_dtypes,
            unquote(file),
        )

    if len(files) > 1:
        map_concurrently(spark, validate_file, select_one_file_per_schema(spark, files))


def select_one_file_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """Return the lexicographically first file for each distinct schema in ``files``.

    Files that PyArrow cannot open on the executors, e.g. on a file system only Spark supports, are always included.
    """

    def get_schema_fingerprint(file: str) -> str:
        try:
            return repr(
                [
                    (field.name, field.type)
                    for field in pq.read_schema(re.sub("^s3a:", "s3:", file))
                ]
            )
        except (OSError, pa.ArrowException):
            return file

    def add_schema_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(
                    map(get_schema_fingerprint, batch["file"].to_pylist()), pa.string()
                ),
            )

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        math.ceil(len(files) / _FILES_PER_TASK)
    )
    files_by_schema = files_df.mapInArrow(
        add_schema_fingerprints, "file string, layout string"
    ).groupBy("layout")
    return sorted(
        row.file for row in files_by_schema.agg(F.min("file").alias("file")).collect()
    )
