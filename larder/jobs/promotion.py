"""Champion/challenger model promotion, evaluated on a holdout set."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.errors import ModelMismatchError
from larder.functions.times import format_run_label, run_time
from larder.jobs.score import score
from larder.jobs.train import save_and_reload
from larder.models.centroid import STAGED, CentroidModel
from larder.models.store import (
    find_model,
    load_model,
    count_model_revisions,
    save_model,
)
from larder.operators.assignment import assign, require_euclidean, with_coordinates
from larder.operators.sampling import build_holdout_condition
from larder.settings import MartSettings
from larder.sources.files import read_snapshot
from larder.sources.storage import Storage, join, unique_name
from larder.training.kmeans import FitSpec, fit_kmeans_jointly

log = logging.getLogger(__name__)

DECISION_FILE = "decision.json"


@dataclass(frozen=True)
class PromotionDecision:
    """The two models compared, the holdout SQL predicate, and each model's holdout cost."""

    in_service: str
    previous_revision: int
    candidate: str
    held_out: str
    old_cost: float
    new_cost: float
    promoted: bool


def retrain_and_promote(
    spark: SparkSession, settings: MartSettings, holdout_one_in: int = 5, seed: int = 0
) -> PromotionDecision:
    """Train a challenger, promote it if its holdout cost is lower, and run the scoring job.

    The champion is the model that scoring currently uses. The challenger reuses its scaling and
    number of centres, and is saved under `candidates` with the decision. Promotion adds one file to
    the champion's directory and retains earlier revisions, so a failed promotion changes nothing.
    """
    champion_path = find_model(spark, settings.preferred_models, settings.artifacts)
    revision = count_model_revisions(spark, champion_path)
    champion = load_model(spark, champion_path, revision)
    features = read_snapshot(spark, settings.features)
    if not isinstance(champion, CentroidModel) or champion.kind != STAGED:
        raise ModelMismatchError(
            f"{champion_path} is no staged model, and cannot be retrained"
        )
    require_euclidean(champion)

    is_holdout = build_holdout_condition(features, holdout_one_in, seed)
    challenger_path = join(
        settings.candidates, unique_name(f"{format_run_label(run_time())}-")
    )
    challenger = save_and_reload(
        spark,
        _train_challenger(champion, features.filter(f"NOT {is_holdout}"), seed),
        challenger_path,
    )
    costs_df = compare_models(features.filter(is_holdout), champion, challenger)
    totals = costs_df.selectExpr(
        "coalesce(sum(old_cost), 0)", "coalesce(sum(new_cost), 0)"
    ).first()
    decision = PromotionDecision(
        champion_path,
        revision,
        challenger_path,
        is_holdout,
        *totals,
        totals[1] < totals[0],
    )
    Storage(spark).commit_json(join(challenger_path, DECISION_FILE), asdict(decision))
    log.info(
        "held-out cost is %g in service and %g for the candidate %s",
        *totals,
        challenger_path,
    )

    if decision.promoted:
        save_model(spark, challenger, champion_path)
        log.info(
            "promoted the candidate; revision %d of %s is kept", revision, champion_path
        )
    score(spark, settings, dataset=settings.features)
    return decision


def compare_models(
    features: DataFrame, old_model: CentroidModel, new_model: CentroidModel
) -> DataFrame:
    """Add `old_cluster`, `old_cost`, `new_cluster` and `new_cost`; costs are squared distances."""
    return assign(
        assign(features, old_model, "old_cluster", "old_cost"),
        new_model,
        "new_cluster",
        "new_cost",
    )


def _train_challenger(
    model: CentroidModel, features: DataFrame, seed: int
) -> CentroidModel:
    """Refit the model's centres on `features`.

    Repeats the last centre if there are too few distinct points, and returns the model unchanged
    if there are none.
    """
    points_df = with_coordinates(features, model.inputs)
    (centres,) = fit_kmeans_jointly(
        points_df, model.dimensions, [FitSpec(model.k)], seed
    )
    if not len(centres):
        return model
    return model.with_centres(
        centres[min(label, len(centres) - 1)] for label in range(model.k)
    )
