"""Streaming jobs that consume the edit log.

Edits can be duplicated or arrive arbitrarily late and must count exactly once, so these jobs set
no watermark. Where duplicates matter, they deduplicate on `edit_id`, an evenly distributed key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.frames import create_local_df
from larder.models.centroid import CentroidModel
from larder.operators.cleaning import (
    conform_schema,
    get_rejected_rows,
    filter_valid_rows,
)
from larder.operators.edits import EDIT_ORDER, score_edits, deduplicate_edits
from larder.operators.quality import compute_daily_quality
from larder.schema import CLEAN_EDIT_SCHEMA, MEASURE_NAMES
from larder.sources.storage import Storage
from larder.sources.tables import UpsertTable, StoredTable
from larder.streaming.runtime import Schedule


def clean_edits(
    edits: DataFrame, features_path: str, quarantine_path: str, schedule: Schedule
) -> list[StreamingQuery]:
    """Append parsed valid edits to `features_path` and raw invalid edits to `quarantine_path`.

    Each output is deduplicated in a separate query, so the long text columns of valid edits are
    never shuffled.
    """
    valid_df = filter_valid_rows(conform_schema(edits)).select(
        "edit_id", "id", *MEASURE_NAMES
    )
    outputs = {
        "features": (valid_df, features_path),
        "quarantine": (get_rejected_rows(edits), quarantine_path),
    }
    for name, (_, path) in outputs.items():
        schedule.claim(edits.sparkSession, name, path)
    queries = []
    for name, (df, path) in outputs.items():
        writer = (
            deduplicate_edits(df).writeStream.format("parquet").option("path", path)
        )
        queries.append(
            schedule.start(edits.sparkSession, writer, name, large_state=True)
        )
    return queries


def read_clean_edits(spark: SparkSession, features_path: str) -> DataFrame:
    """Read the batches committed by `clean_edits`. The result is empty before its first run."""
    if not Storage(spark).exists(features_path):
        return create_local_df(spark, [], CLEAN_EDIT_SCHEMA)
    return spark.read.schema(CLEAN_EDIT_SCHEMA).parquet(features_path)


def assignment_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the `track_assignments` table: each product's cluster as of its latest valid edit."""
    schema = "id bigint, edit_id bigint, edited_at timestamp, cluster int"
    return UpsertTable(spark, path, schema, "id", EDIT_ORDER)


def track_assignments(
    edits: DataFrame, model: CentroidModel, table: UpsertTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Clean, score and upsert each batch. The latest edit is kept, so replays are idempotent."""
    writer = score_edits(edits, model).writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return [schedule.start(edits.sparkSession, writer, "assignments")]


def quality_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the `monitor_quality` table, with one row per UTC edit date."""
    schema = (
        "edit_day date, edits bigint, rejected bigint, without_id bigint, late bigint"
    )
    return StoredTable(spark, path, schema)


def monitor_quality(
    edits: DataFrame, table: StoredTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Maintain daily data quality counts. Late edits update the day on which they were made."""
    writer = compute_daily_quality(edits).writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda daily_counts, _: table.replace(daily_counts))
    return [schedule.start(edits.sparkSession, writer, "quality", large_state=True)]
