"""CLI command and option types, plus helpers shared across commands."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from larder.errors import ModelMismatchError
from larder.models.centroid import STAGED, CentroidModel
from larder.models.store import Model, find_model, load_model
from larder.settings import MartSettings


class Option:
    """The arguments for a single `add_argument` call."""

    def __init__(self, flag: str, help_text: str, **kwargs: Any):
        self.flag = flag
        self.details = {"help": help_text, **kwargs}


class Command(NamedTuple):
    """A CLI subcommand. The docstring of `action` is used as its help text."""

    name: str
    action: Callable[[SparkSession, MartSettings, Namespace], None]
    options: Sequence[Option] = ()


MODEL = Option("--model", "folder of a saved model, instead of the first that exists")


def resolve_model(
    spark: SparkSession, settings: MartSettings, options: Namespace
) -> Model:
    """Load the model given by `--model`, falling back to the scoring job's default model."""
    path = options.model or find_model(
        spark, settings.preferred_models, settings.artifacts
    )
    return load_model(spark, path)


def resolve_centroid_model(
    spark: SparkSession, settings: MartSettings, options: Namespace
) -> CentroidModel:
    """Load a staged model via `resolve_model`, for jobs that need its scaling and centroids."""
    model = resolve_model(spark, settings, options)
    if not isinstance(model, CentroidModel) or model.kind != STAGED:
        raise ModelMismatchError(
            f"{options.command} needs a staged model, such as train saves"
        )
    return model
