"""Jobs that write the models and datasets consumed by the scoring job."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from larder.models.centroid import CentroidModel, ModelInput
from larder.models.store import ARTIFACT_PREFIX, load_model, save_model
from larder.operators.alignment import LabelMapping, align_labels_to_last_run
from larder.operators.assignment import assign
from larder.operators.cleaning import project_features
from larder.operators.sampling import stratified_sample
from larder.sources.files import replace_snapshot
from larder.sources.storage import Storage, join
from larder.training.scaling import fit_scaling, to_vectors
from larder.training.selection import Candidate, select_best_candidate, train_candidates
from larder.training.subclusters import train_subclusters

log = logging.getLogger(__name__)

SWEEP_COUNTS = (4, 6, 8, 10, 12)
BEST_MODEL_FILE = "chosen.json"
_SCALING_FILE = "_scaling.json"


def save_and_reload(
    spark: SparkSession, model: CentroidModel, path: str
) -> CentroidModel:
    """Save a model and return it as the scoring job will load it."""
    save_model(spark, model, path)
    log.info("saved a %s model with %d centres to %s", model.kind, model.k, path)
    return load_model(spark, path)


def sweep(
    features: DataFrame,
    artifacts_path: str,
    k_values: Sequence[int] = SWEEP_COUNTS,
    seed: int = 0,
) -> dict[str, Candidate]:
    """Train and save a `model_k<k>` for each k, and record the one with the best silhouette score.

    The record, `chosen.json`, is advisory: set that model as the override to score with it.
    """
    spark = features.sparkSession
    candidates = train_candidates(features, k_values, seed)
    candidates_by_name = {
        f"{ARTIFACT_PREFIX}{candidate.k}": candidate for candidate in candidates
    }
    for name, candidate in candidates_by_name.items():
        save_model(spark, candidate.model, join(artifacts_path, name))
    best = select_best_candidate(candidates)
    selection = {
        "model_name": f"{ARTIFACT_PREFIX}{best.k}",
        "silhouette": best.silhouette,
    }
    Storage(spark).write_json(join(artifacts_path, BEST_MODEL_FILE), selection)
    log.info(
        "trained %s; %s separates best",
        ", ".join(candidates_by_name),
        selection["model_name"],
    )
    return candidates_by_name


def split(
    features: DataFrame, model: CentroidModel, path: str, num_subclusters: int = 3
) -> list[CentroidModel]:
    """Train a subcluster model for each cluster and save it as `cluster_<label>`."""
    submodels = train_subclusters(features, model, num_subclusters)
    for cluster, submodel in enumerate(submodels):
        save_model(features.sparkSession, submodel, join(path, f"cluster_{cluster}"))
    return submodels


def align(
    features: DataFrame, model: CentroidModel, history: DataFrame, path: str
) -> list[LabelMapping]:
    """Save a copy of the model, relabelled to best match the last published run."""
    label_mappings = align_labels_to_last_run(features, model, history)
    sorted_mappings = sorted(label_mappings, key=lambda mapping: mapping.new_label)
    aligned_model = model.with_centres(
        model.centres[mapping.cluster] for mapping in sorted_mappings
    )
    save_model(features.sparkSession, aligned_model, path)
    return label_mappings


def assemble(
    features: DataFrame, path: str, inputs: Sequence[ModelInput] | None = None
) -> int:
    """Overwrite `path` with assembled feature vectors and save their scaling parameters there.

    The scaling is fitted on `features` unless `inputs` is given, for example from `load_scaling`.
    """
    inputs = inputs or fit_scaling(features).inputs
    row_count = replace_snapshot(to_vectors(features, inputs), path)
    Storage(features.sparkSession).write_json(
        join(path, _SCALING_FILE), list(map(asdict, inputs))
    )
    log.info("wrote %d vectors to %s", row_count, path)
    return row_count


def load_scaling(spark: SparkSession, vectors_path: str) -> list[ModelInput]:
    """Load the means and standard deviations that `assemble` used for a vector dataset."""
    return [
        ModelInput(**entry)
        for entry in Storage(spark).read_json(join(vectors_path, _SCALING_FILE))
    ]


def draw_sample(
    features: DataFrame,
    model: CentroidModel,
    path: str,
    sample_one_in: int = 10,
    seed: int = 0,
) -> int:
    """Overwrite the sample dataset with one in `sample_one_in` products, stratified by cluster."""
    sample_df = stratified_sample(assign(features, model), sample_one_in, seed)
    row_count = replace_snapshot(project_features(sample_df), path)
    log.info("wrote a sample of %d products to %s", row_count, path)
    return row_count
