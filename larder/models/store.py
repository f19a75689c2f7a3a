"""Save, load and locate model artifacts."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from larder.errors import MartError, ModelNotFoundError, UnreadableModelError
from larder.models.centroid import CentroidModel
from larder.models.mllib import load_mllib_model
from larder.sources.storage import Storage, join

Model = CentroidModel | PipelineModel

ARTIFACT_PREFIX = "model_k"
MAX_TABLE_MODELS = 1_000


def save_model(spark: SparkSession, model: CentroidModel, path: str) -> None:
    """Save a model to `path` as a new human-readable JSON revision, keeping earlier revisions.

    The write is atomic, so a failed save leaves the current model unchanged.
    """
    file_path = _model_file_path(path, count_model_revisions(spark, path) + 1)
    Storage(spark).commit_json(file_path, model.to_dict())


def count_model_revisions(spark: SparkSession, path: str) -> int:
    """Count the revisions that `save_model` has written to a folder."""
    return Storage(spark).count_numbered(
        lambda revision: _model_file_path(path, revision)
    )


def load_model(spark: SparkSession, path: str, revision: int | None = None) -> Model:
    """Load a model saved by MLlib or `save_model`, defaulting to the latest revision."""
    storage = Storage(spark)
    if not storage.is_folder(path):
        raise ModelNotFoundError(f"no model folder at {path}")
    revision = count_model_revisions(spark, path) if revision is None else revision
    try:
        if revision:
            return CentroidModel.from_dict(
                storage.read_json(_model_file_path(path, revision))
            )
        return load_mllib_model(spark, path)
    except (KeyError, TypeError, ValueError) as exc:
        raise UnreadableModelError(f"the model at {path} is damaged: {exc!r}") from exc


def find_model(
    spark: SparkSession, preferred_paths: Sequence[str], artifacts_path: str
) -> str:
    """Return the first existing preferred folder, or else the last `model_k*` artifact folder.

    Names are ordered by code point, so `model_k9` sorts after `model_k10`. Files are ignored.
    """
    storage = Storage(spark)
    for path in preferred_paths:
        if storage.is_folder(path):
            return path
    pattern = f"{ARTIFACT_PREFIX}*"
    for entry in reversed(storage.entries(artifacts_path, pattern)):
        if entry.is_folder:
            return join(artifacts_path, entry.name)
    candidates = [*preferred_paths, join(artifacts_path, pattern)]
    raise ModelNotFoundError(f"no model folder at any of: {', '.join(candidates)}")


def models_from_table(models_df: DataFrame) -> dict[str, CentroidModel]:
    """Collect one model per row into a dict keyed by model name, in code point order."""
    rows = models_df.limit(MAX_TABLE_MODELS + 1).collect()
    if len(rows) > MAX_TABLE_MODELS:
        raise MartError(
            f"the table lists over {MAX_TABLE_MODELS} models; select those needed"
        )
    models = {
        row.model_name: CentroidModel.from_dict(row.asDict(recursive=True))
        for row in rows
    }
    return dict(sorted(models.items()))


def _model_file_path(path: str, revision: int) -> str:
    return join(path, "model.json" if revision == 1 else f"model-{revision}.json")
