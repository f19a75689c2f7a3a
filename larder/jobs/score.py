"""Batch job that scores the feature snapshot and writes the predictions snapshot."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from larder.models.store import find_model, load_model
from larder.operators import scoring
from larder.settings import MartSettings
from larder.sources.files import (
    find_first_existing_path,
    read_snapshot,
    replace_snapshot,
    require_disjoint_paths,
)
from larder.sources.storage import Storage, join

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoreReport:
    """A scoring run's paths, scoring mode, and scored and quarantined row counts."""

    dataset: str
    model: str
    mode: str
    output: str
    scored: int
    set_aside: int


def score(
    spark: SparkSession,
    settings: MartSettings,
    dataset: str | None = None,
    model: str | None = None,
    output: str | None = None,
) -> ScoreReport:
    """Assign a cluster to each row of a dataset and overwrite the output with `id` and `cluster`.

    Explicit paths are used as is. Omitted paths come from the settings: the first existing dataset,
    the first existing model, and the predictions snapshot. Rows left unscored, because their vector
    is invalid or a model stage drops them, are counted and quarantined.
    """
    dataset = find_first_existing_path(
        spark, [dataset] if dataset else settings.scoring_inputs
    )
    model = model or find_model(spark, settings.preferred_models, settings.artifacts)
    output = output or settings.predictions
    require_disjoint_paths(spark, dataset, output)
    input_df = read_snapshot(spark, dataset)
    result = scoring.score(input_df, load_model(spark, model))
    log.info("scoring %s with %s in mode %s", dataset, model, result.mode)

    scored_count = replace_snapshot(result.predictions, output)
    # Counting reads only file footers. If every row was scored, there is no second scan.
    quarantined_count = max(input_df.count() - scored_count, 0)
    subdir = "vectors" if result.mode == scoring.VECTOR_MODE else "unscored"
    quarantine_path = join(settings.quarantine, subdir)
    if quarantined_count or Storage(spark).exists(quarantine_path):
        replace_snapshot(
            result.set_aside.filter(lit(quarantined_count > 0)), quarantine_path
        )
    if quarantined_count:
        log.warning(
            "%d rows of %s got no cluster; see %s",
            quarantined_count,
            dataset,
            quarantine_path,
        )
    log.info(
        "wrote %d predictions to %s; %d rows were set aside",
        scored_count,
        output,
        quarantined_count,
    )
    return ScoreReport(
        dataset, model, result.mode, output, scored_count, quarantined_count
    )
