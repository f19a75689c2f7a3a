"""Snapshots: plain Parquet or CSV datasets that a job overwrites in full."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from larder.errors import DatasetNotFoundError, StorageError
from larder.schema import FEATURE_SCHEMA
from larder.sources.storage import Storage, join, scratch_folder

# Allowed in a snapshot directory: Spark part files, markers and checksums, plus job metadata.
_SNAPSHOT_FILE_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc,_*.json,_draft-*}"
# As in RFC 4180, a quote inside a quoted value is escaped by doubling it.
_CSV_OPTIONS = {"header": True, "escape": '"'}


def find_first_existing_path(spark: SparkSession, candidates: Sequence[str]) -> str:
    """Return the first candidate path that exists."""
    storage = Storage(spark)
    for path in candidates:
        if storage.exists(path):
            return path
    raise DatasetNotFoundError(f"no dataset at any of: {', '.join(candidates)}")


def read_snapshot(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a dataset as CSV if the path or its files end in `.csv`, otherwise as Parquet.

    If `schema` is omitted, Parquet uses its embedded schema and CSV uses the feature schema.
    Partially written datasets are rejected.
    """
    if _is_csv(spark, path):
        return _read_csv(spark, path, schema or FEATURE_SCHEMA)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_raw_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read an uncleaned snapshot. CSV values are read as strings and may span multiple lines."""
    if _is_csv(spark, path):
        return spark.read.csv(
            path, multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
        )
    return spark.read.parquet(path)


def replace_snapshot(df: DataFrame, path: str) -> int:
    """Overwrite the dataset at `path` with `df` and return the number of rows written.

    Data is written to a sibling staging directory and moved into place once complete, so a failure
    leaves the previous snapshot intact. On success, the previous snapshot is archived in the
    `_replaced` directory.

    Rows are counted during the write, so the source is read only once. An empty DataFrame produces
    a readable dataset with the full schema. Raises `StorageError` if `path` contains anything
    other than a snapshot, or if `df` reads from it.
    """
    storage = Storage(df.sparkSession)
    observation = Observation()
    _require_replaceable(storage, df, path)
    writer = df.observe(observation, expr("count(*) AS rows")).write
    with storage.new_folder(
        posixpath.dirname(storage.qualified(path)), "_incoming-"
    ) as staging_dir:
        if _is_csv_name(path):
            writer.csv(staging_dir, **_CSV_OPTIONS)
        else:
            writer.parquet(staging_dir)
        replace_folder(storage, staging_dir, path)
    return observation.get["rows"]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new shared scratch directory and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths are equal or nested, since writing the target would corrupt the source."""
    storage = Storage(spark)
    shorter, longer = sorted(
        (storage.qualified(path) + "/" for path in (source, target)), key=len
    )
    if longer.startswith(shorter):
        raise StorageError(f"the output {target} overlaps the input {source}")


def replace_folder(storage: Storage, staging_dir: str, path: str) -> None:
    """Move a completed staging directory to `path`, archiving any existing data in `_replaced`."""
    backup_path = storage.set_aside(path, beside=path) if storage.exists(path) else None
    try:
        storage.move(staging_dir, path)
    except BaseException:
        if backup_path and not storage.exists(path):
            storage.move(backup_path, path)
        raise


def _is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether a dataset is CSV. Raise if it is missing or partially written."""
    storage = Storage(spark)
    if not storage.exists(path):
        raise DatasetNotFoundError(f"no dataset at {path}")
    if storage.exists(join(path, "_temporary")):
        raise StorageError(
            f"{path} is half-written: its job is still running or has broken off"
        )
    return _is_csv_name(path) or storage.count(path, "*.{csv,csv.gz}") > 0


def _is_csv_name(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV, matching columns to the schema by name. Unknown columns are read as strings."""
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    header = spark.read.csv(path, **_CSV_OPTIONS).columns
    fields = [
        StructField(name, types.get(name.lower(), StringType())) for name in header
    ]
    return spark.read.csv(
        path, StructType(fields), enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )


def _require_replaceable(storage: Storage, df: DataFrame, path: str) -> None:
    if not storage.exists(path):
        return
    if storage.is_folder(path):
        is_snapshot = storage.count(path) == storage.count(path, _SNAPSHOT_FILE_GLOB)
    else:
        is_snapshot = path.lower().endswith((".parquet", ".csv"))
    if not is_snapshot:
        raise StorageError(
            f"{path} holds something other than a snapshot and is left as it is"
        )
    if storage.is_read_by(path, df):
        raise StorageError(f"{path} cannot be replaced by rows that are read from it")
