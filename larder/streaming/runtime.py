"""Helpers for reading file streams and running restartable streaming queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.errors import StorageError
from larder.session import temporary_settings, get_unset_defaults
from larder.sources.storage import Storage, join, unique_name

# Keep state that grows with the data on executor disks rather than on the heap.
# Disable row count tracking for progress reports, which costs an extra lookup per key.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_FILE = "_stream.json"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories using the given schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location (on shared storage) and trigger settings for a streaming job.

    With an `interval` such as "1 minute", the job runs until stopped. Without one, it processes
    all available data and exits. Either way, restarting with the same `checkpoint` resumes it.

    `partitions` overrides the session's shuffle partition count. A stateful job keeps the count
    from its first run.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def claim(self, spark: SparkSession, query_name: str, *output_dirs: str) -> None:
        """Bind output directories to a query's checkpoint, raising if they belong to another.

        Sinks detect replayed batches by batch ID. A new checkpoint restarts IDs from 0, so its
        batches would be mistaken for replays and dropped.
        """
        storage = Storage(spark)
        checkpoint_marker = join(self.checkpoint, query_name, _STREAM_FILE)
        if not storage.exists(checkpoint_marker):
            storage.commit_json(checkpoint_marker, unique_name("stream-"))
        stream_id = storage.read_json(checkpoint_marker)
        for output_dir in output_dirs:
            output_marker = join(output_dir, _STREAM_FILE)
            if not storage.exists(output_marker):
                storage.commit_json(output_marker, stream_id)
            elif storage.read_json(output_marker) != stream_id:
                raise StorageError(
                    f"{output_dir} was written under another checkpoint than {self.checkpoint}: "
                    "resume from that one, or start again with new output folders"
                )

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        query_name: str,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query. With `large_state`, use RocksDB unless the session sets a state store."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", join(self.checkpoint, query_name)
        ).trigger(**trigger)
        settings = get_unset_defaults(
            spark, _ROCKSDB_STATE_CONFIG if large_state else {}
        )
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session config at startup, so the overrides can be temporary.
        with temporary_settings(spark, settings):
            return writer.start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
