"""Parallel JDBC reads and appends for relational databases."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import parse_qs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType

from larder.frames import union_all
from larder.sources.key_ranges import KeyRange, find_balanced_split_points

log = logging.getLogger(__name__)

_SEEKS_PER_STATEMENT = 64
# MySQL Connector/J: use a UTC session, cursor-based fetching and multi-row batch inserts.
_MYSQL_DEFAULTS = {
    "driver": "com.mysql.cj.jdbc.Driver",
    "connectionTimeZone": "UTC",
    "forceConnectionTimeZoneToSession": "true",
    "useCursorFetch": "true",
    "rewriteBatchedStatements": "true",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and a concurrency limit.

    `options` are passed unchanged to Spark's JDBC source. `connections` limits the number of
    tasks that access the database concurrently. MySQL sessions use UTC unless overridden in the
    URL or `options`.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        key: str = "id",
        selection: str | None = None,
        predicates: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table, or the SQL query in `selection`, using the database's schema.

        The read is split into balanced range partitions on `key`, which should be an indexed
        integer column. For other key types, pass `predicates` in the database's SQL dialect;
        every row must match exactly one. Without an integer key or predicates, all rows are read
        over a single connection.

        All-uppercase column names are lowercased, since many databases fold unquoted identifiers
        to uppercase.
        """
        source = f"({selection}) selected" if selection else table
        df = self._read(spark, source)
        key_field = {column.name.lower(): column for column in df.schema}.get(
            key.lower()
        )
        if predicates:
            df = self._read(spark, source, list(predicates)).coalesce(self.connections)
        elif key_field and _is_integral_type(key_field.dataType):
            df = self._read(spark, source, self._parts(spark, source, key_field.name))
        else:
            log.warning(
                "%s has no whole-number %s and is read over one connection", table, key
            )
        return df.toDF(
            *(name.lower() if name.isupper() else name for name in df.columns)
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Batch-insert rows into an existing table, using one transaction per task.

        Fail if the table is missing, since Spark would otherwise create it without constraints.
        """
        target_columns = {
            name.lower(): name for name in self._read(df.sparkSession, table).columns
        }
        renamed = df.toDF(
            *(target_columns.get(name.lower(), name) for name in df.columns)
        )
        properties = {"numPartitions": str(self.connections), **self._properties()}
        renamed.write.jdbc(self.url, table, "append", properties)

    def _parts(self, spark: SparkSession, table: str, column: str) -> list[str] | None:
        """Build disjoint partition predicates that cover every possible row.

        Return None if there are no split points.
        """
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        key = dialect.quoteIdentifier(column)

        def query_ranges(
            aggregate: str, ranges: Sequence[KeyRange]
        ) -> dict[KeyRange, int | None]:
            queries = [
                (f"{aggregate}({key})", f"{key} BETWEEN {low} AND {high}")
                for low, high in ranges
            ]
            num_tasks = len(ranges) // _SEEKS_PER_STATEMENT + 1
            num_tasks = (
                max(num_tasks, self.connections) if aggregate == "COUNT" else num_tasks
            )
            return dict(
                zip(ranges, self._ask(spark, table, queries, num_tasks), strict=True)
            )

        bounds = self._ask(
            spark, table, [(f"MIN({key})", "1 = 1"), (f"MAX({key})", "1 = 1")], 1
        )
        splits = (
            []
            if None in bounds
            else find_balanced_split_points(
                query_ranges, KeyRange(*bounds), self.connections
            )
        )
        if not splits:
            return None
        inner_ranges = (
            f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(splits)
        )
        return [
            f"{key} < {splits[0]} OR {key} IS NULL",
            *inner_ranges,
            f"{key} >= {splits[-1]}",
        ]

    def _ask(
        self,
        spark: SparkSession,
        table: str,
        queries: Sequence[tuple[str, str]],
        num_tasks: int,
    ) -> list[int | None]:
        """Run each (aggregate, predicate) query in the database and return the results in order."""
        selects = [
            f"SELECT {index} AS question, {aggregate} AS answer FROM {table} WHERE {predicate}"
            for index, (aggregate, predicate) in enumerate(queries)
        ]
        batches = filter(
            None, (" UNION ALL ".join(selects[i::num_tasks]) for i in range(num_tasks))
        )
        results = union_all(
            self._read(spark, f"({batch}) answers") for batch in batches
        )
        rows = sorted(results.coalesce(self.connections).collect())
        return [None if value is None else int(value) for _, value in rows]

    def _read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def _properties(self) -> dict[str, str]:
        defaults = _MYSQL_DEFAULTS if self.url.startswith("jdbc:mysql:") else {}
        url_params = parse_qs(self.url.partition("?")[2])
        properties = {
            **{
                name: value
                for name, value in defaults.items()
                if name not in url_params
            },
            "user": self.user,
            "password": self.password,
            "fetchsize": 10_000,
            "batchsize": 10_000,
            **self.options,
        }
        return {
            name: str(value) for name, value in properties.items() if value is not None
        }


def _is_integral_type(data_type: DataType) -> bool:
    if isinstance(data_type, DecimalType):
        return data_type.scale == 0
    return isinstance(data_type, IntegralType)
