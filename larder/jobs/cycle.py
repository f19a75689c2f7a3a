"""The mart's two top-level jobs, which orchestrate the prepare, score and publish stages."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.errors import NoPredictionsError
from larder.functions.times import format_run_label, run_time
from larder.jobs.prepare import prepare
from larder.jobs.publish import publish
from larder.jobs.score import score
from larder.settings import MartSettings
from larder.sources.storage import Storage, join

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The feature snapshot's row count, plus the published row count and stages for this call."""

    features: int
    published: int
    stages: tuple[str, ...]


def refresh(
    spark: SparkSession,
    settings: MartSettings,
    at: datetime | None = None,
    source: DataFrame | None = None,
) -> RunReport:
    """Rebuild the feature snapshot, then publish any pending predictions.

    If no products remain after cleaning, the load is treated as invalid and nothing is published.
    """
    row_count = prepare(spark, settings, source)
    report = publish(spark, settings, at) if row_count else None
    published, stages = (
        (report.appended, ("prepare", "publish")) if report else (0, ("prepare",))
    )
    log.info(
        "refreshed the mart: %d features written, %d rows published",
        row_count,
        published,
    )
    return RunReport(row_count, published, stages)


def run_cycle(
    spark: SparkSession, settings: MartSettings, at: datetime | None = None
) -> RunReport:
    """Prepare, score and publish for run timestamp `at`. Pass the same timestamp again to resume.

    Each stage writes a completion marker to its snapshot, and replacing the snapshot removes the
    marker. This prevents reuse of a snapshot that is stale, partially written or overwritten by
    another job. If the model scores no products, the run fails and can be resumed with a different
    model.
    """
    at, stages = run_time(at), []
    checkpoint = _RunCheckpoint(Storage(spark), settings, at)
    log.info("running the cycle of %s", at.isoformat())
    if (row_count := checkpoint.features_if_published()) is not None:
        return RunReport(row_count, 0, ())

    if (row_count := checkpoint.features_behind(settings.predictions)) is None:
        if not (row_count := checkpoint.features_behind(settings.features)):
            row_count = prepare(spark, settings)
            checkpoint.mark(settings.features, row_count)
            stages.append("prepare")
        if not row_count:
            return RunReport(0, 0, tuple(stages))
        report = score(spark, settings, dataset=settings.features)
        if not report.scored:
            raise NoPredictionsError(
                f"{report.model} scored none of the {row_count} products"
            )
        checkpoint.mark(settings.predictions, row_count)
        stages.append("score")

    published = publish(spark, settings, at).appended
    checkpoint.mark_published(row_count)
    return RunReport(row_count, published, (*stages, "publish"))


class _RunCheckpoint:
    """Persistent completion markers for a run. Each marker stores the run's feature row count."""

    def __init__(self, storage: Storage, settings: MartSettings, at: datetime):
        self._storage = storage
        self._run = format_run_label(at)
        self._receipt = join(settings.runs, f"{self._run}-published.json")

    def mark(self, snapshot_path: str, features: int) -> None:
        self._storage.commit_json(self._marker(snapshot_path), {"features": features})

    def mark_published(self, features: int) -> None:
        self._storage.commit_json(self._receipt, {"features": features})

    def features_behind(self, snapshot_path: str) -> int | None:
        return self._read(self._marker(snapshot_path))

    def features_if_published(self) -> int | None:
        return self._read(self._receipt)

    def _marker(self, snapshot_path: str) -> str:
        return join(snapshot_path, f"_finished-{self._run}.json")

    def _read(self, path: str) -> int | None:
        return (
            self._storage.read_json(path)["features"]
            if self._storage.exists(path)
            else None
        )
