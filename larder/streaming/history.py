"""Streaming jobs that consume newly published history rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from larder.operators.history import get_product_transitions
from larder.schema import HISTORY_SCHEMA
from larder.sources.tables import UpsertTable, StoredTable
from larder.streaming.runtime import Schedule


def histogram_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the `count_clusters` table, with one row per cluster."""
    return StoredTable(
        spark, path, "cluster int, cnt bigint, last_processed_at timestamp"
    )


def count_clusters(
    history: DataFrame, table: StoredTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Write each cluster's row count across all runs and its latest run time after every batch."""
    counts = history.groupBy("cluster").agg(
        expr("count(*) AS cnt"), expr("max(processed_at) AS last_processed_at")
    )
    writer = counts.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda totals, _: table.replace(totals))
    return [schedule.start(history.sparkSession, writer, "histogram")]


def alert_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of alerts written by `alert_on_cluster_changes`."""
    schema = "id bigint, processed_at timestamp, from_cluster int, to_cluster int"
    return StoredTable(spark, path, schema)


def last_cluster_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the state table for `alert_on_cluster_changes`: each product's latest history row."""
    return UpsertTable(spark, path, HISTORY_SCHEMA, "id", ["processed_at"])


def alert_on_cluster_changes(
    history: DataFrame,
    alerts: StoredTable,
    state_table: UpsertTable,
    schedule: Schedule,
) -> list[StreamingQuery]:
    """Append an alert whenever a product's cluster differs from that of its previous row.

    Batches must arrive in run order; row order within a batch does not matter. State is kept in a
    table rather than in Python keyed state, so a run of any size is a single window operation in
    the JVM.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write alerts before updating state. If a replayed batch's alerts are already committed,
        # it is not compared again against state that may already include it.
        timeline = state_table.read_keys(batch_df).unionByName(batch_df)
        alerts.append(
            get_product_transitions(timeline).filter("from_cluster <> to_cluster"),
            batch=batch_id,
        )
        state_table.upsert(batch_df)

    schedule.claim(history.sparkSession, "alerts", alerts.path, state_table.path)
    writer = history.writeStream.foreachBatch(process_batch)
    return [schedule.start(history.sparkSession, writer, "alerts")]
