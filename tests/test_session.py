"""Tests for temporary Spark session settings."""

import pytest

from larder.session import temporary_settings, get_unset_defaults

CHOSEN = "spark.sql.shuffle.partitions"
OPEN = "spark.sql.parquet.columnarReaderBatchSize"


def test_defaults_do_not_override_explicit_session_settings(spark):
    assert get_unset_defaults(spark, {CHOSEN: "3", OPEN: "5"}) == {OPEN: "5"}


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError), temporary_settings(
        spark, {CHOSEN: "3", OPEN: "5"}
    ):
        assert (spark.conf.get(CHOSEN), spark.conf.get(OPEN)) == ("3", "5")
        raise RuntimeError("stopped by the test")
    assert spark.conf.getAll == original_conf
