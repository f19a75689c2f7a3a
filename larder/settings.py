"""Configuration for a mart's dataset, model and table locations."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any, Self
from urllib.parse import urlparse

from larder.sources.database import Database
from larder.sources.storage import join

MODEL_ENV_VAR = "LARDER_MODEL_DIR"
PASSWORD_ENV_VAR = "LARDER_DB_PASSWORD"

_NON_PATH_FIELDS = ("database", "raw_table", "raw_predicates", "history_table")


@dataclass(frozen=True)
class MartSettings:
    """Paths and table names for a mart. Any path may be a URI that Spark can read.

    If `database` is set, products are read from `raw_table` and runs are written to
    `history_table`. Otherwise, the `raw_products` and `history` directories are used.
    """

    # Default dataset paths.
    raw_products: str = "data/raw/products.parquet"
    features: str = "data/clean/features.parquet"
    vectors: str = "data/clean/products_features.parquet"
    sample: str = "data/clean/products_sample.parquet"
    predictions: str = "data/out/predictions.parquet"
    history: str = "data/out/history"
    serving: str = "data/out/serving"
    archive: str = "data/out/archive"
    backfill: str = "data/out/backfill"
    streams: str = "data/streams"
    quarantine: str = "data/quarantine"
    runs: str = "data/runs"

    # Default model paths, in order of precedence.
    model_override: str | None = None
    fast_model: str = "data/out/kmeans_model_fast"
    full_model: str = "data/out/kmeans_model"
    artifacts: str = "artifacts/kmeans"
    candidates: str = "artifacts/candidates"

    # Database connection and default table names.
    database: Database | None = None
    raw_table: str = "raw_products"
    history_table: str = "predictions"
    # JDBC partition predicates for reading a `raw_table` with a non-integer id.
    raw_predicates: Sequence[str] = ()

    @property
    def scoring_inputs(self) -> tuple[str, ...]:
        """Candidate input paths for scoring, in order of precedence."""
        return (self.features, self.vectors, self.sample)

    @property
    def retracted(self) -> str:
        """Path of the table that stores history rows from retracted runs."""
        return join(self.quarantine, "retracted")

    @property
    def preferred_models(self) -> tuple[str, ...]:
        """Model directories that scoring checks before falling back to `artifacts`."""
        return tuple(
            filter(None, (self.model_override, self.fast_model, self.full_model))
        )

    def under(self, root: str) -> Self:
        """Return a copy with all relative paths resolved against `root`."""
        paths = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name not in _NON_PATH_FIELDS
        }
        non_uri_paths = {
            name: path
            for name, path in paths.items()
            if path and not urlparse(path).scheme
        }
        return self.changed(
            **{name: join(root, path) for name, path in non_uri_paths.items()}
        )

    def changed(self, **settings: Any) -> Self:
        """Return a copy with the given settings replaced."""
        return replace(self, **settings)


def load_settings(
    file: str | None = None,
    root: str | None = None,
    environment: Mapping[str, str] = os.environ,
) -> MartSettings:
    """Load settings from an optional TOML file and environment variables.

    The file accepts the fields of `MartSettings`, a `root` for relative paths, and a
    `[database]` section with the fields of `Database`. Environment variables can set the model
    override and the database password, and take precedence over the file.
    """
    config: dict[str, Any] = {}
    if file:
        with open(file, "rb") as stream:
            config = tomllib.load(stream)
    config_root = config.pop("root", "")
    if "database" in config:
        password = environment.get(PASSWORD_ENV_VAR, config["database"].get("password"))
        config["database"] = Database(**{**config["database"], "password": password})
    settings = MartSettings(**config).under(root or config_root)
    override = environment.get(MODEL_ENV_VAR, "").strip()
    return settings.changed(model_override=override) if override else settings
