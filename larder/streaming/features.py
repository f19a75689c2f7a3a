"""Streaming jobs that consume incoming feature files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from larder.functions.times import from_micros
from larder.jobs.publish import publish_rows
from larder.models.centroid import CentroidModel
from larder.models.store import Model, load_model, save_model
from larder.operators.scoring import score
from larder.sources.history import HistoryStore
from larder.sources.storage import Storage, join
from larder.streaming.runtime import Schedule
from larder.training.refitting import CountedModel, update_model


def score_and_publish(
    features: DataFrame,
    model: Model,
    history: HistoryStore,
    quarantine_path: str,
    schedule: Schedule,
) -> list[StreamingQuery]:
    """Score each micro-batch and publish it as one run.

    The run time is the batch timestamp, which Spark stores in the checkpoint. A batch replayed
    after a restart therefore maps to the same run, and only its missing rows are published.
    """

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        if first_row := batch_df.selectExpr("unix_micros(processed_at)").first():
            publish_rows(batch_df, history, from_micros(first_row[0]), quarantine_path)

    predictions = score(features, model).predictions.withColumn(
        "processed_at", current_timestamp()
    )
    writer = predictions.writeStream.foreachBatch(publish_batch)
    return [schedule.start(features.sparkSession, writer, "publish")]


class ModelSeries:
    """Model versions saved by `update_centres`: one directory per batch, loadable for scoring."""

    def __init__(self, spark: SparkSession, path: str, start: CentroidModel):
        self._spark = spark
        self._storage = Storage(spark)
        self.path = path
        self._start = CountedModel(start, (0,) * start.k)

    def folder(self, batch_id: int) -> str:
        """Return the model directory for a batch."""
        return join(self.path, f"batch_{batch_id:08d}")

    def after(self, batch_id: int) -> CountedModel:
        """Return the model and cluster sizes after a batch, or the initial state before batch 0."""
        if batch_id < 0:
            return self._start
        cluster_sizes = self._storage.read_json(self._members_file(batch_id))
        return CountedModel(
            load_model(self._spark, self.folder(batch_id)), tuple(cluster_sizes)
        )

    def latest(self) -> CountedModel:
        """Return the model from the last committed batch."""
        return self.after(
            self._storage.count_numbered(lambda n: self._members_file(n - 1)) - 1
        )

    def include(self, features: DataFrame, batch_id: int) -> None:
        """Update the previous batch's model with `features` and save it for this batch.

        The cluster sizes file is written last and serves as the commit marker.
        """
        if not self._storage.exists(self._members_file(batch_id)):
            state = update_model(self.after(batch_id - 1), features)
            save_model(self._spark, state.model, self.folder(batch_id))
            self._storage.commit_json(self._members_file(batch_id), state.members)

    def _members_file(self, batch_id: int) -> str:
        return join(self.folder(batch_id), "members.json")


def update_centres(
    features: DataFrame, series: ModelSeries, schedule: Schedule
) -> list[StreamingQuery]:
    """Permanently assign each batch's points to their nearest centres, then update the centres."""
    schedule.claim(features.sparkSession, "centres", series.path)
    writer = features.writeStream.foreachBatch(series.include)
    return [schedule.start(features.sparkSession, writer, "centres")]
