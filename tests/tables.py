"""Small test tables covering edge cases. All names, values and malformed strings are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larder.schema import MEASURE_NAMES, RAW_MEASURE_NAMES

_TIME = pa.timestamp("us", "UTC")
_INPUT = pa.struct(
    {"measure": pa.string(), **dict.fromkeys(("fill", "shift", "scale"), "double")}
)
SCHEMAS = {
    "raw_products": {
        "id": "int64",
        "name": "string",
        **dict.fromkeys(RAW_MEASURE_NAMES, "double"),
    },
    "product_edits": {
        "edit_id": "int64",
        "id": "int64",
        **dict.fromkeys(("name", "brand", "category", *MEASURE_NAMES), "string"),
        "edited_at": _TIME,
        "received_at": _TIME,
    },
    "product_features": {"id": "int64", **dict.fromkeys(MEASURE_NAMES, "double")},
    "product_vectors": {"id": "int64", "features": pa.list_(pa.float64())},
    "pending_predictions": {"id": "int64", "prediction": "int32"},
    "prediction_history": {"id": "int64", "cluster": "int32", "processed_at": _TIME},
    "recent_history": {"id": "int64", "cluster": "int32", "processed_at": _TIME},
    "saved_models": {
        **dict.fromkeys(("model_name", "kind", "metric"), "string"),
        "inputs": pa.list_(_INPUT),
        "centres": pa.list_(pa.list_(pa.float64())),
    },
}


def write_table(path: Path | str, table_name: str, rows: Sequence[tuple]) -> str:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every mart table to `output_dir`. Tables missing from `rows_by_table` are empty."""
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def utc(text: str) -> datetime:
    """Parse a string such as `03-09 10:30` as a UTC timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def features(product_id: int, **measures: float | None) -> tuple:
    """Build a feature row. Measure names omit the `_100g` suffix, and values default to null."""
    values = (measures.get(name.removesuffix("_100g")) for name in MEASURE_NAMES)
    return product_id, *(None if value is None else float(value) for value in values)


def make_edit(
    edit_id: int,
    product_id: int | None,
    at: str,
    delay_seconds: float = 0,
    **fields: str | None,
) -> tuple:
    """Build a product edit row with event time `at`, received `delay_seconds` later."""
    raw_measures = (fields.get(name.removesuffix("_100g")) for name in MEASURE_NAMES)
    attributes = (fields.get(name) for name in ("name", "brand", "category"))
    return (
        edit_id,
        product_id,
        *attributes,
        *raw_measures,
        utc(at),
        utc(at) + timedelta(seconds=delay_seconds),
    )


def _make_staged_model(
    name: str, measures: Sequence[str], centre_coords: Sequence[float]
) -> tuple:
    """Build a staged model row. Centres on the diagonal and power-of-two scales keep ties exact."""
    inputs = [(m, 8.0, 0.0, 512.0 if m == "energy_100g" else 16.0) for m in measures]
    return (
        name,
        "staged",
        "euclidean",
        inputs,
        [[float(x)] * len(measures) for x in centre_coords],
    )


MODELS = [
    _make_staged_model("kmeans_model_fast", RAW_MEASURE_NAMES, [0, 2, 5, 90]),
    _make_staged_model("kmeans_model", MEASURE_NAMES, [0.25, 1.75, 1.75, 6, 80]),
    _make_staged_model("model_k4", ["salt_100g"], [1]),
    _make_staged_model("model_k9", ["sugars_100g", "fat_100g"], [3, 1]),
    _make_staged_model("model_k10", MEASURE_NAMES, [1, 1, 4]),
    _make_staged_model("model_k64", ["fat_100g"], [500]),
    (
        "vector_model",
        "bare",
        "euclidean",
        [],
        [[1.0] * 7, [-1.0] * 7, [1.0] * 7, [4.0] * 7],
    ),
    (
        "vector_model_cosine",
        "bare",
        "cosine",
        [],
        [[8.0] + [0.0] * 6, [0.5] * 7, [2.0] * 7],
    ),
]

_LARGE_BIGINT = 9_000_000_000_000_000_000
_ALL_MEASURES = (
    "energy",
    "proteins",
    "fat",
    "carbohydrates",
    "sugars",
    "fiber",
    "salt",
)
_MIDPOINT_VALUES = {**dict.fromkeys(_ALL_MEASURES, 16), "energy": 512}
_SECONDS_PER_DAY = 86_400

EDGE_CASE_TABLES = {
    "saved_models": MODELS,
    "raw_products": [
        (1, "On the bounds ", 4000.0, 100.0, 0.0),
        (2, "", None, None, None),
        (3, None, 4000.000001, -0.1, 5.0),
        (4, 'Tea "Ёж"', nan, 1.0, None),
        (5, "Endless", 1.0, inf, -inf),
        (6, "Midway", 512.0, 16.0, 16.0),
        (7, "Minus zero", -0.0, 0.0, None),
        (-8, "Negative code", 10.0, 2.0, 3.0),
        (_LARGE_BIGINT, "Huge code", 2000.0, 50.0, 50.0),
    ],
    "product_features": [
        features(1, energy=4000, fat=100, sugars=1, salt=2),
        features(2),
        features(3, energy=100, fat=1, sugars=5, salt=2),
        features(6, **_MIDPOINT_VALUES),
        features(7, energy=0, fat=0),
        features(9),
        features(10, **{**dict.fromkeys(_ALL_MEASURES, 100), "energy": 4000}),
        *(features(n, **dict.fromkeys(_ALL_MEASURES, 0.1)) for n in range(20, 34)),
        features(_LARGE_BIGINT, energy=2000, sugars=50),
    ],
    "product_edits": [
        make_edit(
            1,
            1,
            "01-31 23:59:59",
            fat="12,5",
            energy="4000",
            brand=" Éco ",
            category="Oils",
        ),
        make_edit(
            1,
            1,
            "01-31 23:59:59",
            fat="12,5",
            energy="4000",
            brand=" Éco ",
            category="Oils",
        ),
        make_edit(
            2,
            1,
            "02-01 00:00",
            3600,
            fat="1e2",
            salt=",5",
            brand="éCO",
            category="oils",
        ),
        make_edit(3, 1, "02-01 00:00", 3600.001, fat="+3", sugars="12,", brand="Eco"),
        make_edit(
            4,
            1,
            "01-15",
            60 * _SECONDS_PER_DAY,
            **dict.fromkeys(_ALL_MEASURES, "99"),
            category="Oils",
        ),
        make_edit(5, 1, "06-01", fat="100.01", brand="\tEco"),
        make_edit(6, None, "03-09 10:30", fat="\t7.25\n", salt="5 g", brand="  "),
        make_edit(6, None, "03-09 10:30", fat="\t7.25\n", salt="5 g", brand="  "),
        make_edit(7, None, "03-09 10:30", fat="nAn", brand=""),
        make_edit(
            8,
            2,
            "03-01",
            fat="2f",
            salt="1.5d",
            sugars="0x1p3",
            fiber="1_0",
            energy="1,234.5",
        ),
        make_edit(
            9,
            2,
            "03-01",
            9 * _SECONDS_PER_DAY,
            fat="",
            salt=" ",
            sugars="４２",
            fiber="1,5\xa0",
            energy=".",
        ),
        make_edit(10, 3, "04-01", fat="-Infinity", name="long\tname\n" * 2_000),
        make_edit(11, 3, "04-02", energy="1e999"),
        make_edit(
            12, 11, "02-01", **dict.fromkeys(_ALL_MEASURES, "1,234"), category="Oils"
        ),
        make_edit(
            13, 11, "03-01", **dict.fromkeys(_ALL_MEASURES, "095"), category="Oils"
        ),
        make_edit(14, 6, "12-31 23:00", fat="5", salt="5 g", sugars="-0"),
        make_edit(15, _LARGE_BIGINT, "01-01", fat="5 G", proteins="\x015"),
    ],
    "product_vectors": [
        (1, [1.0] * 7),
        (1, [1.0] * 7),
        (1, [-2.0] * 7),
        (None, [5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.1]),
        (2, [0.0] * 7),
        (3, None),
        (4, []),
        (5, [1.0] * 8),
        (6, [1.0] * 6 + [None]),
        (7, [nan] + [1.0] * 6),
        (8, [1.0] * 6 + [-inf]),
        (9, [2.5] * 7),
        (10, [None] * 7),
    ],
    "pending_predictions": [
        (1, 0),
        (1, 0),
        (2, 1),
        (2, 2),
        (2, 2),
        (3, None),
        (3, 1),
        (None, 1),
        (None, 2),
        (None, None),
        (4, None),
        (6, 4),
        (7, 3),
        (12, -1),
        (_LARGE_BIGINT, 2),
    ],
    "prediction_history": [
        *((1, 0, utc(at)) for at in ["01-31 23:59:59", "02-01", "07-02"]),
        (1, 1, utc("03-01")),
        *((2, 1, utc(at)) for at in ["01-31 23:59:59", "02-01", "04-03", "07-02"]),
        (3, 2, utc("03-01")),
        (6, 0, utc("03-09 10:30")),
        (6, 1, utc("07-01")),
        (7, 1, utc("07-02")),
        (10, 99, utc("07-02")),
        (20, 4, utc("07-02")),
        (40, -3, utc("03-09 10:30")),
        (_LARGE_BIGINT, 2, utc("03-01")),
    ],
    "recent_history": [
        (1, 5, utc("07-01")),
        (6, 2, utc("07-01")),
        (7, 3, utc("07-01 00:00:01")),
        (50, 0, utc("07-01")),
    ],
}
