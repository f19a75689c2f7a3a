"""Measure definitions and table schemas shared by all jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    """A numeric column and its inclusive range of valid values."""

    name: str
    low: float
    high: float


# Nutrition values per 100 g, in output order: energy in kJ, the others in grams.
MEASURES = (
    Measure("energy_100g", 0.0, 4000.0),
    Measure("proteins_100g", 0.0, 100.0),
    Measure("fat_100g", 0.0, 100.0),
    Measure("carbohydrates_100g", 0.0, 100.0),
    Measure("sugars_100g", 0.0, 100.0),
    Measure("fiber_100g", 0.0, 100.0),
    Measure("salt_100g", 0.0, 100.0),
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)

# Measures available in the source database's product table.
RAW_MEASURE_NAMES = ("energy_100g", "fat_100g", "sugars_100g")

VECTOR_COLUMN = "features"


def _fields(names: tuple[str, ...], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in names)


RAW_SCHEMA = f"id bigint, name string, {_fields(RAW_MEASURE_NAMES, 'double')}"
FEATURE_SCHEMA = f"id bigint, {_fields(MEASURE_NAMES, 'double')}"
EDIT_SCHEMA = (
    "edit_id bigint, id bigint, name string, brand string, category string, "
    f"{_fields(MEASURE_NAMES, 'string')}, edited_at timestamp, received_at timestamp"
)
CLEAN_EDIT_SCHEMA = f"edit_id bigint, {FEATURE_SCHEMA}"
VECTOR_SCHEMA = f"id bigint, {VECTOR_COLUMN} array<double>"
PENDING_SCHEMA = "id bigint, prediction int"
PREDICTION_SCHEMA = "id bigint, cluster int"
HISTORY_SCHEMA = "id bigint, cluster int, processed_at timestamp"
MODEL_TABLE_SCHEMA = (
    "model_name string, kind string, metric string, "
    "inputs array<struct<measure: string, fill: double, shift: double, scale: double>>, "
    "centres array<array<double>>"
)
