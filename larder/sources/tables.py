"""Versioned Parquet tables with atomic commits.

Spark's built-in writers cannot overwrite a directory they are reading, and a failed write leaves
it corrupt. Here each write goes to a new subdirectory, called a *load*, and becomes visible only
once a small version file lists it. Readers always see a consistent table, and no data is deleted.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr
from pyspark.sql.types import StructType

from larder.frames import create_local_df
from larder.operators.keyed import fits_broadcast, latest_per_key
from larder.sources.storage import Storage, join, unique_name

MAX_LOADS = 256
_MAX_LISTED_KEYS = 10_000
_MAX_KEY_RANGES = 64


@dataclass(frozen=True)
class WriteCommit:
    """Metadata for one load: directory, row count, micro-batch ID and time range (microseconds)."""

    folder: str
    rows: int
    newest: int | None = None
    batch: int | None = None
    oldest: int | None = None

    def may_start_before(self, micros: int) -> bool:
        """Return whether the load may contain rows older than the given timestamp."""
        return self.rows > 0 and (self.oldest is None or self.oldest < micros)


class StoredTable:
    """A table supporting append and overwrite. If two writes conflict, the later commit fails."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._time_column = time_column
        self._storage = Storage(spark)

    def loads(self) -> list[WriteCommit]:
        """Return the loads in the current table version, oldest first."""
        return self._current()[1]

    def read(self) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        return self.read_loads(self.loads())

    def read_loads(self, loads: Sequence[WriteCommit]) -> DataFrame:
        """Read the rows of the given loads."""
        if not loads:
            return create_local_df(self.spark, [], self.schema)
        paths = [join(self.path, load.folder) for load in loads]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def version(self) -> int:
        """Return the current table version, which equals the number of commits."""
        return self._storage.count_numbered(self._version_file)

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Append `df` and return the row count. An already committed `batch` ID is a no-op.

        Beyond `MAX_LOADS`, the smaller half of the loads is compacted to bound version file size.
        """
        version, loads = self._current()
        if batch is not None and any(load.batch == batch for load in loads):
            return 0
        load = self._write(df, batch)
        if load.rows:
            self._commit(version + 1, [*self._thinned(loads), load])
        return load.rows

    def replace(
        self,
        df: DataFrame,
        based_on: int | None = None,
        keeping: Sequence[WriteCommit] = (),
    ) -> int:
        """Overwrite all loads except `keeping` with `df` and return the number of rows written.

        If `df` was derived from this table, pass the version that was read as `based_on`. The call
        then fails instead of discarding changes committed since that version.
        """
        version = self.version() if based_on is None else based_on
        load = self._write(df)
        self._commit(version + 1, [load, *keeping])
        return load.rows

    def compact(self) -> None:
        """Compact all loads into one, preserving their latest micro-batch ID."""
        version, loads = self._current()
        self._commit(version + 1, [self._merged(loads)])

    def superseded(self) -> list[str]:
        """Return the directories of replaced or failed loads."""
        active_dirs = {load.folder for load in self.loads()}
        entries = self._storage.entries(self.path, "load-*")
        return [
            join(self.path, entry.name)
            for entry in entries
            if entry.name not in active_dirs
        ]

    def retire_superseded(self) -> list[str]:
        """Archive the `superseded` loads in `_replaced` next to the table and return the new paths.

        Only current data remains in the table directory. No other job may use the table meanwhile.
        """
        return [
            self._storage.set_aside(load_path, beside=self.path)
            for load_path in self.superseded()
        ]

    def _thinned(self, loads: Sequence[WriteCommit]) -> Sequence[WriteCommit]:
        if len(loads) < MAX_LOADS:
            return loads
        small_loads = sorted(loads, key=lambda load: load.rows)[: len(loads) // 2 + 1]
        return [
            *(load for load in loads if load not in small_loads),
            self._merged(small_loads),
        ]

    def _merged(self, loads: Sequence[WriteCommit]) -> WriteCommit:
        last_batch_id = max(
            (load.batch for load in loads if load.batch is not None), default=None
        )
        return self._write(self.read_loads(loads), last_batch_id)

    def _version_file(self, version: int) -> str:
        return join(self.path, "_versions", f"{version:010d}.json")

    def _current(self) -> tuple[int, list[WriteCommit]]:
        version = self.version()
        manifest = (
            self._storage.read_json(self._version_file(version)) if version else []
        )
        return version, [WriteCommit(**load) for load in manifest]

    def _commit(self, version: int, loads: Sequence[WriteCommit]) -> None:
        self._storage.commit_json(
            self._version_file(version), [asdict(load) for load in loads]
        )

    def _write(self, df: DataFrame, batch: int | None = None) -> WriteCommit:
        load_dir = unique_name("load-")
        observation = Observation()
        metrics = [expr("count(*) AS rows")]
        if self._time_column:
            metrics.append(expr(f"unix_micros(max({self._time_column})) AS newest"))
            metrics.append(expr(f"unix_micros(min({self._time_column})) AS oldest"))
        schema = StructType.fromDDL(self.schema)
        conformed_df = df.selectExpr(*schema.names).to(schema)
        conformed_df.observe(observation, *metrics).write.parquet(
            join(self.path, load_dir)
        )
        return WriteCommit(load_dir, batch=batch, **observation.get)


class UpsertTable(StoredTable):
    """A merge-on-read table that keeps the latest row per key, as ranked by the `order` columns.

    An upsert writes only its own rows, so its cost is independent of table size, and late or
    repeated upserts are safe. Reads deduplicate across loads. Beyond `max_loads`, the delta loads
    are compacted; the base load is rewritten only when the deltas are comparable to it in size.
    Every load is range-partitioned by the key, which must be an integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        order: Sequence[str],
        max_loads: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._order = order
        self._max_loads = max_loads

    def upsert(self, df: DataFrame) -> int:
        """Upsert `df` and return the number of distinct keys it contains."""
        key_count = self.append(self._winners(df))
        version, loads = self._current()
        if len(loads) > self._max_loads:
            base, *deltas = loads
            if len(deltas) == 1 or 2 * sum(load.rows for load in deltas) >= base.rows:
                self.compact()
            else:
                self._commit(version + 1, [base, self._merged(deltas)])
        return key_count

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        loads = self.loads()
        if len(loads) <= 1:
            return self.read_loads(loads)
        delta_row_count = sum(load.rows for load in loads[1:])
        if fits_broadcast(loads[0].rows) or not fits_broadcast(delta_row_count):
            return self._winners(self.read_loads(loads))
        # Small delta on a large base: broadcast its keys so only the affected rows are shuffled.
        base_df = self.read_loads(loads[:1])
        delta_df = self.read_loads(loads[1:])
        keys_df = broadcast(delta_df.select(self._key))
        affected_df = base_df.join(keys_df, self._key, "left_semi").unionByName(
            delta_df
        )
        return self._winners(affected_df).unionByName(
            base_df.join(keys_df, self._key, "left_anti")
        )

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Read the latest row for each key in `df`, possibly along with rows for other keys.

        The result is limited to the requested keys when they are few and the table is large. Key
        ranges are pushed down to the scan to skip non-matching files, row groups and pages.
        """
        loads = self.loads()
        if fits_broadcast(sum(load.rows for load in loads)):
            return self.read()
        keys_df = df.select(self._key).dropna()
        key_rows = keys_df.take(_MAX_LISTED_KEYS + 1)
        if len(key_rows) <= _MAX_LISTED_KEYS:
            key_count, ranges = len(key_rows), _compute_key_ranges(
                sorted({key for (key,) in key_rows})
            )
        else:
            key_count, *bounds = keys_df.agg(
                count("*"), F.min(self._key), F.max(self._key)
            ).first()
            ranges = [bounds]
        predicates = (
            f"{self._key} >= {low} AND {self._key} <= {high}" for low, high in ranges
        )
        filtered_df = self.read_loads(loads).filter(" OR ".join(predicates) or "false")
        if fits_broadcast(key_count):
            filtered_df = filtered_df.join(broadcast(keys_df), self._key, "left_semi")
        return self._winners(filtered_df)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, [self._key], self._order)

    def _merged(self, loads: Sequence[WriteCommit]) -> WriteCommit:
        return self._write(self._winners(self.read_loads(loads)))

    def _write(self, df: DataFrame, batch: int | None = None) -> WriteCommit:
        return super()._write(df.orderBy(self._key), batch)


def _compute_key_ranges(keys: Sequence[int]) -> list[tuple[int, int]]:
    """Cover the ascending keys with a bounded number of ranges, splitting at the widest gaps."""
    indices_by_gap = sorted(range(1, len(keys)), key=lambda i: keys[i - 1] - keys[i])
    boundaries = sorted({0, *indices_by_gap[: _MAX_KEY_RANGES - 1], len(keys)})
    return [(keys[start], keys[stop - 1]) for start, stop in pairwise(boundaries)]
