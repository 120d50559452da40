"""Job that publishes a validated, deduplicated snapshot of the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.operators.frames import create_literal_df
from slipgauge.runtime.session import map_concurrently
from slipgauge.sources.published import Outputs, VersionedOutput
from slipgauge.sources.schemas import EXTRA_TABLES, HISTORY, SOURCE_TABLES, Table
from slipgauge.sources.tables import Source, open_source, table_path

SNAPSHOT_OUTPUT = "snapshot"


def source_snapshot_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    extra_tables: bool = False,
) -> DataFrame:
    """Validate the schemas of the twelve source tables and publish a deduplicated snapshot for downstream jobs.

    Values are not modified. The history table keeps its duplicates because revision counts include them. All tables
    are committed atomically to ``<output>/snapshot``. ``extra_tables`` adds the saved starts and the position history.
    Returns the number of rows read, written and dropped per table.
    """
    tables = open_source(spark, source)
    outputs = Outputs(spark, output)
    schemas = (*SOURCE_TABLES, *EXTRA_TABLES) if extra_tables else SOURCE_TABLES
    validated_dfs = dict(
        zip(schemas, map_concurrently(spark, tables.raw, schemas), strict=True)
    )
    snapshots = VersionedOutput(spark, outputs.path(SNAPSHOT_OUTPUT))
    version = snapshots.draft()
    (version_dir,) = snapshots.paths(version)

    def copy_table(table: Table) -> dict[str, object]:
        raw_df = validated_dfs[table]
        path = table_path(version_dir, table)
        (raw_df if table == HISTORY else tables.records(table)).write.parquet(path)
        rows_read = raw_df.count()
        rows_written = spark.read.schema(table.columns).parquet(path).count()
        counts = {
            "rows_read": rows_read,
            "rows_written": rows_written,
            "rows_dropped": rows_read - rows_written,
        }
        return {"table_name": table.name} | {
            name: F.lit(count).cast("long") for name, count in counts.items()
        }

    load_stats = map_concurrently(spark, copy_table, schemas)
    snapshots.commit(version)
    return outputs.table("source_snapshot_load").replace(
        create_literal_df(spark, load_stats)
    )
