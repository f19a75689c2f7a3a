"""Commands that build models and related datasets from the feature snapshot."""

from argparse import Namespace

from pyspark.sql import SparkSession

from larder.cli.commands import (
    MODEL,
    Command,
    Option,
    resolve_model,
    resolve_centroid_model,
)
from larder.jobs import promotion, train
from larder.jobs.publish import open_history
from larder.models.centroid import CentroidModel
from larder.models.mllib import to_mllib
from larder.settings import MartSettings
from larder.sources.files import read_snapshot
from larder.training import recipes
from larder.training.refitting import refit


def _train(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Train and save the full or the fast model."""
    features = read_snapshot(spark, settings.features)
    if options.fast:
        model = recipes.train_on_sample(features, options.clusters)[0]
        path = settings.fast_model
    else:
        model = recipes.train_on_measures(features, options.clusters)
        path = settings.full_model
    train.save_and_reload(spark, model, path)


def _retrain(spark: SparkSession, settings: MartSettings, _: Namespace) -> None:
    """Train a challenger model, promote it if it outperforms the current model, then score."""
    promotion.retrain_and_promote(spark, settings)


def _sweep(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Train one model per cluster count and record the one with the best cluster separation."""
    train.sweep(
        read_snapshot(spark, settings.features), settings.artifacts, options.clusters
    )


def _refit(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Save a copy of a model with its centroids refitted on the current feature snapshot."""
    features = read_snapshot(spark, settings.features)
    refit_result = refit(features, resolve_centroid_model(spark, settings, options))
    train.save_and_reload(spark, refit_result.model, options.output)


def _align(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Save a copy of a model with its cluster IDs aligned to the last published run."""
    features = read_snapshot(spark, settings.features)
    history = open_history(spark, settings)
    train.align(
        features,
        resolve_centroid_model(spark, settings, options),
        history.read(),
        options.output,
    )


def _export(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Export a model in MLlib format."""
    model = resolve_model(spark, settings, options)
    (to_mllib(spark, model) if isinstance(model, CentroidModel) else model).save(
        options.output
    )


def _sample(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Replace the sample dataset with a 10 percent random sample, stratified by cluster."""
    features = read_snapshot(spark, settings.features)
    train.draw_sample(
        features, resolve_centroid_model(spark, settings, options), settings.sample
    )


def _assemble(spark: SparkSession, settings: MartSettings, _: Namespace) -> None:
    """Replace the vector dataset with standardised product feature vectors."""
    train.assemble(read_snapshot(spark, settings.features), settings.vectors)


_NUM_CLUSTERS = Option("--clusters", "the number of clusters", type=int, default=8)
_CLUSTER_COUNTS = Option(
    "--clusters", "numbers to try", type=int, nargs="+", default=train.SWEEP_COUNTS
)
_FAST = Option("--fast", "train the fast model, on a sample", action="store_true")
_OUTPUT = Option("--output", "folder for the new model", required=True)

COMMANDS = (
    Command("train", _train, [_NUM_CLUSTERS, _FAST]),
    Command("retrain", _retrain),
    Command("sweep", _sweep, [_CLUSTER_COUNTS]),
    Command("refit", _refit, [MODEL, _OUTPUT]),
    Command("align", _align, [MODEL, _OUTPUT]),
    Command("export", _export, [MODEL, _OUTPUT]),
    Command("sample", _sample, [MODEL]),
    Command("assemble", _assemble),
)
