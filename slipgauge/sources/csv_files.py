"""Lossless CSV export and import.

Fields use standard CSV quoting, with embedded quotes doubled. An empty field is null and ``""`` is an empty string.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from slipgauge.sources.published import VersionedOutput
from slipgauge.sources.schemas import Table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # An explicit line separator prevents line breaks inside quoted fields from being normalised.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so cap the file size to limit the work per read task.
_ROWS_PER_FILE = 250_000


def export_csv(df: DataFrame, output_dir: str) -> str:
    """Publish ``df`` as CSV files with headers, replacing any previous export, and return the path to the files."""
    output = VersionedOutput(df.sparkSession, output_dir)
    version = output.draft()
    (path,) = output.paths(version)
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)
    output.commit(version)
    return path


def load_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Load the current export or plain CSV files from ``path``. A header mismatch or malformed record fails the read."""
    # Spark reads an empty field as ``nullValue``, and any string equal to ``nullValue`` as null. The default is the
    # empty string, so use a random sentinel that cannot occur in the data to preserve empty strings.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
        "nullValue": uuid.uuid4().hex,
    }
    reader = spark.read.schema(table.columns).options(
        **_CSV_OPTIONS, **strict_options, multiLine=True
    )
    return reader.csv(VersionedOutput(spark, path).content_path())
