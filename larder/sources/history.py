"""History of published assignments: one row per product and run time, with no nulls."""

import logging
from datetime import datetime
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from larder.functions.times import instant, run_time, to_micros
from larder.operators.predictions import to_history_rows
from larder.schema import HISTORY_SCHEMA
from larder.sources.database import Database
from larder.sources.files import materialize
from larder.sources.tables import StoredTable

log = logging.getLogger(__name__)


class HistoryStore(Protocol):
    """History table interface used by the publishing jobs."""

    def read(self) -> DataFrame:
        """Read all rows, with columns `id`, `cluster` and `processed_at`."""

    def read_run(self, processed_at: datetime) -> DataFrame:
        """Read the rows of a single run."""

    def append_run(self, assignments: DataFrame, processed_at: datetime) -> int:
        """Append the assignments (one per id) missing from the run and return their count."""


class ParquetHistory(StoredTable):
    """History store backed by Parquet files, with atomic appends."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY_SCHEMA, time_column="processed_at")

    def read_since(self, since: datetime) -> DataFrame:
        """Read rows processed at or after `since`, pruning loads that contain only older rows."""
        recent_loads = [
            load
            for load in self.loads()
            if load.rows and load.newest >= to_micros(since)
        ]
        return self.read_loads(recent_loads).filter(f"processed_at >= {instant(since)}")

    def read_run(self, processed_at: datetime) -> DataFrame:
        """Read the rows of a single run."""
        return self.read_since(processed_at).filter(
            f"processed_at = {instant(processed_at)}"
        )

    def append_run(self, assignments: DataFrame, processed_at: datetime) -> int:
        """Append assignments missing from the run. For a new run, Catalyst drops the anti join."""
        return self.append(
            to_history_rows(
                assignments.join(self.read_run(processed_at), "id", "left_anti"),
                processed_at,
            )
        )


class DatabaseHistory:
    """History store backed by an existing database table with second-precision UTC timestamps.

    Timestamps are transferred as strings because JDBC would shift them by the executor's time
    zone. The database session should also use UTC: in a zone with daylight saving time, the
    database shifts timestamps that fall in the skipped hour.
    """

    def __init__(
        self, spark: SparkSession, database: Database, table: str, max_attempts: int = 3
    ):
        self.spark = spark
        self._database = database
        self._table = table
        self._attempts = max_attempts

    def read(self) -> DataFrame:
        """Read all rows in parallel."""
        return self._read_where("1 = 1")

    def read_run(self, processed_at: datetime) -> DataFrame:
        """Read the rows of a single run, pushing the filter down to the database."""
        return self._read_where(
            f"processed_at = '{run_time(processed_at):%Y-%m-%d %H:%M:%S}'"
        )

    def append(self, df: DataFrame) -> None:
        """Insert timestamped rows, sorted by key to speed up index updates."""
        utc_expr = "timestampadd(SECOND, unix_seconds(processed_at), TIMESTAMP_NTZ '1970-01-01')"
        sorted_df = df.sortWithinPartitions("id", "processed_at")
        self._database.append(
            sorted_df.selectExpr(
                "id", "cluster", f"string({utc_expr}) AS processed_at"
            ),
            self._table,
        )

    def append_run(self, assignments: DataFrame, processed_at: datetime) -> int:
        """Insert the assignments missing from the run.

        If an executor is lost just after a task commits, Spark retries the task, which violates
        the primary key. After a failure, the missing rows are therefore recomputed and the insert
        is retried, for up to `max_attempts` attempts in total.
        """
        missing_df = self._missing(assignments, processed_at)
        appended_count = missing_df.count()
        for _ in range(self._attempts - 1):
            try:
                self.append(to_history_rows(missing_df, processed_at))
                return appended_count
            except (Py4JJavaError, PySparkException):
                log.warning(
                    "the append to %s broke off; adding what is missing", self._table
                )
                missing_df = self._missing(missing_df, processed_at)
        self.append(to_history_rows(missing_df, processed_at))
        return appended_count

    def _missing(self, assignments: DataFrame, processed_at: datetime) -> DataFrame:
        """Materialize the unpublished assignments so no task reads the table during the insert."""
        return materialize(
            assignments.join(self.read_run(processed_at), "id", "left_anti"),
            "unpublished",
        )

    def _read_where(self, condition: str) -> DataFrame:
        query = (
            "SELECT id, cluster, CAST(processed_at AS CHAR(29)) AS utc_text "
            f"FROM {self._table} WHERE {condition}"
        )
        return self._database.read_table(
            self.spark, self._table, selection=query
        ).selectExpr(
            "bigint(id) AS id",
            "int(cluster) AS cluster",
            "timestamp(concat(trim(utc_text), 'Z')) AS processed_at",
        )
