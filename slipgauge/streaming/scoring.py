"""Streaming risk scoring of tasks as they reach their prediction date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slipgauge.defaults import ALERT_THRESHOLD
from slipgauge.errors import SchemaError
from slipgauge.model.risk import RiskModel
from slipgauge.operators.dedup import drop_exact_duplicates
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import FEATURES
from slipgauge.sources.tables import read_stream
from slipgauge.streaming.runner import computed_once, start

CHECKPOINT_SCORES = "checkpoint_scores"
ALERTS = "risk_alerts"


def maintain_scores(
    features: DataFrame,
    model: RiskModel,
    outputs: Outputs,
    threshold: float = ALERT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each task in a stream of feature rows once, and upsert one alert per flagged task.

    Preprocessing uses only statistics fitted during training, so a score does not depend on other rows in the batch.
    Both tables are keyed by task, so replaying a batch does not duplicate alerts.
    """
    scores_table = outputs.rolling_table(CHECKPOINT_SCORES)
    alerts_table = outputs.rolling_table(ALERTS)

    @computed_once
    def upsert_scores_and_alerts(scores: DataFrame) -> None:
        scores_table.upsert(scores, ["task_id"])
        alerts_table.upsert(scores.filter("flagged").drop("flagged"), ["task_id"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores = model.score(batch_df).select(
            "task_id", "prediction_date", "started_late_cat", "predicted_proba"
        )
        upsert_scores_and_alerts(
            scores.withColumn("flagged", F.col("predicted_proba") >= threshold),
            batch_id,
        )

    writer = drop_exact_duplicates(features, "task_id").writeStream.foreachBatch(
        score_batch
    )
    return start(writer, outputs, CHECKPOINT_SCORES, interval)


def stream_checkpoint_scores(
    spark: SparkSession,
    source: str,
    model: str,
    output: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Score new feature-table files in the ``source`` folder with the saved ``model``."""
    outputs = Outputs(spark, output)
    risk_model = RiskModel.load(spark, model)
    if (
        department_key := risk_model.values.departments.key
    ) not in FEATURES.schema.names:
        raise SchemaError(
            f"the model needs {department_key}, which feature-table files do not have"
        )
    maintain_scores(
        read_stream(spark, source, FEATURES), risk_model, outputs, threshold
    ).awaitTermination()
    return outputs.table(CHECKPOINT_SCORES).read()
