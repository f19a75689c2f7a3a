"""Incremental updates to stored tables that avoid a full rebuild from their sources."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from larder.frames import cached
from larder.functions.times import from_micros, run_time
from larder.models.centroid import CentroidModel
from larder.operators.assignment import assign
from larder.operators.edits import EDIT_ORDER, get_valid_product_edits
from larder.operators.history import (
    get_latest_assignments,
    merge_run,
    build_monthly_sketches,
)
from larder.operators.keyed import broadcast_if_small
from larder.operators.predictions import get_publishable_rows
from larder.operators.snapshots import with_rescoring_outcome
from larder.schema import (
    FEATURE_SCHEMA,
    HISTORY_SCHEMA,
    MEASURE_NAMES,
    PREDICTION_SCHEMA,
    RAW_MEASURE_NAMES,
)
from larder.sources.history import ParquetHistory
from larder.sources.tables import UpsertTable, StoredTable

log = logging.getLogger(__name__)


class FeatureTable(UpsertTable):
    """Each product's measures with the `edit_id` and `edited_at` of the edit that set them."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{FEATURE_SCHEMA}, edit_id bigint, edited_at timestamp"
        super().__init__(spark, path, schema, "id", EDIT_ORDER)

    def start_from(self, snapshot: DataFrame) -> int:
        """Initialise the table from a snapshot with one row per id. Any edit overrides its rows."""
        return self.replace(snapshot.withColumns(dict.fromkeys(EDIT_ORDER, lit(None))))

    def merge_edits(self, edits: DataFrame) -> int:
        """Upsert all measures of each product's latest valid edit, unless a newer one is stored."""
        product_count = self.upsert(
            get_valid_product_edits(edits).select("id", *MEASURE_NAMES, *EDIT_ORDER)
        )
        log.info("merged edits of %d products into %s", product_count, self.path)
        return product_count


class PredictionTable(StoredTable):
    """Each product's `cluster` and its `outcome` in the most recent update."""

    def __init__(self, spark: SparkSession, path: str, model: CentroidModel):
        super().__init__(spark, path, f"{PREDICTION_SCHEMA}, outcome string")
        self._model = model

    def start_from(self, snapshot: DataFrame) -> int:
        """Rebuild the table by scoring a full snapshot. Also use this to switch models."""
        scored_df = assign(snapshot, self._model)
        return self.replace(scored_df.selectExpr("id", "cluster", "'added' AS outcome"))

    def follow(self, old_df: DataFrame, new_df: DataFrame) -> int:
        """Apply the changes between two snapshots. The table must currently reflect `old_df`.

        Only new and changed products are scored. Unchanged products keep their stored cluster, and
        products missing from `new_df` are deleted.
        """
        version = self.version()
        tracked_cols = list(dict.fromkeys(RAW_MEASURE_NAMES + self._model.measures))
        diff_df = with_rescoring_outcome(
            new_df.select("id", *tracked_cols), old_df, self.read(), tracked_cols
        )
        with cached(diff_df):
            unchanged_df = diff_df.filter("outcome = 'kept'").withColumn(
                "cluster", col("stored_cluster")
            )
            scored_df = assign(diff_df.filter("outcome <> 'kept'"), self._model)
            return self.replace(unchanged_df.unionByName(scored_df), based_on=version)


class ServingTable(StoredTable):
    """Each product's latest published `cluster` and `processed_at`, and its `first_processed_at`.

    A run covers most products, so merging rewrites the table and reading it is a plain scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{HISTORY_SCHEMA}, first_processed_at timestamp")

    def start_from(self, history: DataFrame) -> int:
        """Rebuild the table from the full history."""
        return self.replace(get_latest_assignments(history))

    def merge(self, snapshot: DataFrame, at: datetime) -> int:
        """Merge one run's publishable predictions. Handles replayed and out-of-order runs."""
        version = self.version()
        merged_df = merge_run(self.read(), get_publishable_rows(snapshot), run_time(at))
        return self.replace(merged_df, based_on=version)

    def restore(self, products: DataFrame, history: DataFrame) -> int:
        """Restore the given products from `history` by id, deleting those with no history rows."""
        version = self.version()
        ids_df = products.select("id").distinct()
        ids_df = broadcast_if_small(ids_df, products.count())
        restored_df = get_latest_assignments(history.join(ids_df, "id", "left_semi"))
        unaffected_df = self.read().join(ids_df, "id", "left_anti")
        return self.replace(unaffected_df.unionByName(restored_df), based_on=version)


class SketchTable(StoredTable):
    """Mergeable sketches of the products published per month and cluster."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "month_start date, cluster int, publishes bigint, sketch binary"
        super().__init__(spark, path, schema)

    def start_from(self, history: DataFrame) -> int:
        """Rebuild the sketches from the full history."""
        return self.replace(build_monthly_sketches(history))

    def catch_up(self, history: ParquetHistory) -> int:
        """Recompute the sketches from the last stored month onwards, without reading older runs."""
        version, stored_df = self.version(), self.read()
        (last_month,) = stored_df.selectExpr("unix_date(max(month_start))").first()
        if last_month is None:
            return self.start_from(history.read())
        recent_df = build_monthly_sketches(
            history.read_since(from_micros(last_month * 86_400_000_000))
        )
        closed_months_df = stored_df.filter(f"unix_date(month_start) < {last_month}")
        return self.replace(closed_months_df.unionByName(recent_df), based_on=version)
