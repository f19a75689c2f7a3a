"""Tests for schema conformance and bounds validation. The malformed strings are synthetic."""

import math
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from larder.errors import MissingColumnError
from larder.frames import create_local_df
from larder.operators import cleaning
from larder.schema import MEASURE_NAMES, Measure
from larder.sources.catalog import read_table
from tests.helpers import explain_plan, collect_sorted_rows
from tests.tables import write_table

PARSE_CASES = {
    "12,5": 12.5,
    " 7.25 ": 7.25,
    "\t3\r\n": 3.0,
    "1,234": 1.234,
    ",5": 0.5,
    "12,": 12.0,
    "+3": 3.0,
    "007": 7.0,
    "1,5E1": 15.0,
    "2f": 2.0,
    "1,5D": 1.5,
    "0x1p3": 8.0,
    "-0X1,8P-1f": -0.75,
    "1e999": math.inf,
    "iNf": math.inf,
    " -INFINITY": -math.inf,
    "nan": math.nan,
    "-NAN": math.nan,
    **dict.fromkeys(
        ["", " ", "-", ",", "n/a", "5 g", "<0,5", "1,234.5", "1 250", "1-2", "1/2"]
    ),
    **dict.fromkeys(
        ["2ff", "0x10", "0xp1", "0x1p", "infd", "nanf", "f", "0x1p3 g", "1e2.5f"]
    ),
    **dict.fromkeys(["1_0", "1e", "４２", "−3", "1\xa0", "1\x85", "\x001"]),
}


def parse(spark, texts):
    source_df = create_local_df(spark, enumerate(texts), "id bigint, fat_100g string")
    return [
        repr(value)
        for _, value in collect_sorted_rows(cleaning.parse_measures(source_df))
    ]


def parse_in_python(text):
    if not text.isascii() or re.search(r"[_\x1c-\x1f]", text):
        return None
    normalized = re.sub(r"(?<=[\d.])[fd]$", "", text.replace(",", ".").strip().lower())
    try:
        return (
            float.fromhex(normalized)
            if re.match(r"[+-]?0x.*p", normalized)
            else float(normalized)
        )
    except ValueError:
        return None


def test_strings_parse_to_double_or_null(spark):
    assert parse(spark, PARSE_CASES) == list(map(repr, PARSE_CASES.values()))


@settings(max_examples=10, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_parsing_matches_python_on_arbitrary_text(spark, rng):
    tokens = [*"0123456789", *",.,.+-eE/ \t\x0b\x01dfxp_\xa0", "nan", "Inf", "inity"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(500)]
    assert parse(spark, texts) == [repr(parse_in_python(text)) for text in texts]


def test_drops_rows_outside_inclusive_bounds(spark):
    fat_values = [0.0, 100.0, None, -0.1, 100.1, math.nan, math.inf, -math.inf]
    rows = [(product_id, fat, 4000.0) for product_id, fat in enumerate(fat_values)] + [
        (9, 1.0, 4000.1)
    ]
    source_df = create_local_df(
        spark, rows, "id bigint, fat_100g double, energy_100g double"
    )
    assert collect_sorted_rows(
        cleaning.clean(source_df).select("id", "fat_100g")
    ) == list(enumerate(fat_values[:3]))
    assert [
        row[0] for row in collect_sorted_rows(cleaning.get_rejected_rows(source_df))
    ] == [3, 4, 5, 6, 7, 9]


def test_normalizes_numeric_types_and_column_name_case(spark):
    schema = "ID int, extra string, FAT_100G float, salt_100g decimal(5, 2), sugars_100g smallint"
    features_df = cleaning.clean(
        create_local_df(spark, [(1, "x", 0.1, Decimal("1.25"), 7)], schema)
    )
    assert features_df.dtypes == [
        ("id", "bigint"),
        *((name, "double") for name in MEASURE_NAMES),
    ]
    assert collect_sorted_rows(features_df) == [
        (1, None, None, 0.1, None, 7.0, None, 1.25)
    ]


def test_supports_custom_measures(spark):
    source_df = create_local_df(
        spark, [(1, "7,5"), (2, "15")], "id bigint, `p.H` string"
    )
    assert collect_sorted_rows(cleaning.clean(source_df, [Measure("p.H", 0, 14)])) == [
        (1, 7.5)
    ]


def test_missing_id_column_raises(spark):
    with pytest.raises(MissingColumnError, match="id"):
        cleaning.clean(create_local_df(spark, [(1.0,)], "fat_100g double"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_id_raises_but_malformed_measures_become_null(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rows = [(" 12", "?"), (None, "1"), ("x", "1")]
    source_df = create_local_df(session, rows, "id string, fat_100g string")
    cleaned_df = cleaning.clean(source_df.limit(2)).select("id", "fat_100g")
    assert collect_sorted_rows(cleaned_df) == [(None, 1.0), (12, None)]
    with pytest.raises(PySparkException, match="no bigint: x"):
        cleaning.clean(source_df).collect()


@pytest.mark.parametrize("sql_type", ["double", "float", "decimal(5, 1)"])
def test_fractional_id_raises_instead_of_causing_key_collision(spark, sql_type):
    source_df = spark.range(2).selectExpr(f"cast(12 + id / 2 AS {sql_type}) AS id")
    assert collect_sorted_rows(cleaning.cast_id(source_df.filter("id = 12"))) == [(12,)]
    with pytest.raises(PySparkException, match="no bigint: 12.5"):
        cleaning.cast_id(source_df).collect()


def test_integer_and_decimal_measures_are_cast_without_parsing(spark, tmp_path):
    numeric_df = spark.range(200).selectExpr(
        "id", "int(id) fat_100g", "decimal(id) salt_100g"
    )
    numeric_df.write.parquet(str(tmp_path / "numbers"))
    features_df = cleaning.clean(spark.read.parquet(str(tmp_path / "numbers")))
    assert "LessThanOrEqual(fat_100g,100)" in explain_plan(features_df)
    assert "string" not in explain_plan(features_df)
    assert features_df.count() == 101


@pytest.mark.parametrize("table", ["raw_products", "product_edits"])
def test_cleaning_splits_the_source_and_is_idempotent(spark, data_dir, table):
    source_df = read_table(spark, data_dir, table)
    valid_df = cleaning.clean(source_df)
    assert (
        valid_df.count() + cleaning.get_rejected_rows(source_df).count()
        == source_df.count()
    )
    assert collect_sorted_rows(cleaning.clean(valid_df)) == collect_sorted_rows(
        valid_df
    )


def test_detects_nan_when_parquet_statistics_are_within_bounds(spark, tmp_path):
    rows = [(1, "fine", 1.0, 1.0, 1.0), (2, "broken", math.nan, 1.0, 1.0)]
    source_df = spark.read.parquet(
        write_table(tmp_path / "raw.parquet", "raw_products", rows)
    )
    violations_df = cleaning.find_bound_violations(source_df).drop("amount")
    assert collect_sorted_rows(violations_df) == [(2, "broken", "energy_100g", "nan")]
