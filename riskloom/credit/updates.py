"""Incremental processing: upsert lender updates into the credit store and recompute the derived data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.credit import features, history
from riskloom.operators.joins import skew_join, estimate_size_bytes, prefilter_by_keys
from riskloom.operators.latest import latest_per_key
from riskloom.sources.schemas import APPLICANT_ID, RAW_TABLE_SCHEMAS
from riskloom.sources.stored import KeyedTable
from riskloom.sources.tables import SourceTables

CREDIT_KEY = [APPLICANT_ID, "credit_id"]

_VERSION_COLUMNS = ("reported_at", "update_id")
_CREDIT_STORE_SCHEMA = StructType(list(RAW_TABLE_SCHEMAS["credit_updates"])).add(
    "merge_action", "string"
)


class CreditStore:
    """Keyed table that holds the current version of each credit.

    Each row records the update it came from, so stale or duplicate updates are ignored
    regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base_history: DataFrame,
        fingerprint: list[str],
    ):
        """Open the store, rebuilding it on ``base_history`` if the stored fingerprint differs from ``fingerprint``."""
        self._table = KeyedTable(spark, path, _CREDIT_STORE_SCHEMA, CREDIT_KEY)
        if self._table.basis() != fingerprint:
            self._table.replace(
                self._rebased(base_history),
                fingerprint,
                estimate_size_bytes(base_history),
            )

    def _rebased(self, base_history: DataFrame) -> DataFrame:
        null_version_cols = {
            name: F.lit(None).cast(_CREDIT_STORE_SCHEMA[name].dataType)
            for name in _VERSION_COLUMNS
        }
        base_rows = base_history.distinct().withColumns(
            {**null_version_cols, "merge_action": F.lit("kept")}
        )
        if not self._table.exists():
            return base_rows
        stored_updates = (
            self._table.read().filter(F.isnotnull("update_id")).drop("merge_action")
        )
        base_keys = base_rows.select(
            *CREDIT_KEY, F.lit("updated").alias("merge_action")
        )
        upserts = stored_updates.join(base_keys, CREDIT_KEY, "left").fillna(
            "inserted", "merge_action"
        )
        return base_rows.join(stored_updates, CREDIT_KEY, "left_anti").unionByName(
            upserts
        )

    def version(self) -> int:
        """Return the table version, which increases with every change."""
        return self._table.version()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the credits with their latest ``update_id`` and ``merge_action`` (kept, updated or inserted).

        If ``near`` is given, prune the scan to the buckets that contain its applicants.
        """
        return self._table.read(near).select(
            *RAW_TABLE_SCHEMAS["credit_history"].names, "update_id", "merge_action"
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest update for each credit, unless the stored version is the same or newer."""
        stored = prefilter_by_keys(
            self._table.read(near=updates), updates.select(*CREDIT_KEY)
        ).select(
            *CREDIT_KEY,
            F.struct(*_VERSION_COLUMNS).alias("stored_version"),
            F.col("merge_action").alias("stored_action"),
        )
        candidates = latest_per_key(updates, CREDIT_KEY, _VERSION_COLUMNS).join(
            stored, CREDIT_KEY, "left"
        )
        is_newer = F.coalesce(
            F.struct(*_VERSION_COLUMNS) > F.col("stored_version"), F.lit(True)
        )
        merge_action = F.when(
            F.col("stored_action").isin("kept", "updated"), "updated"
        ).otherwise("inserted")
        self._table.upsert(
            candidates.filter(is_newer).withColumn("merge_action", merge_action)
        )


def recompute_affected_features(sources: SourceTables, updates: DataFrame) -> DataFrame:
    """Recompute feature rows for only the applicants in ``updates``."""
    affected_ids = updates.select(APPLICANT_ID).distinct()
    submissions = prefilter_by_keys(sources.applicants, affected_ids)
    affected_sources = sources._replace(
        applicants=skew_join(
            submissions,
            affected_ids,
            on=[APPLICANT_ID],
            how="inner",
            spread_by=["source_seq"],
        ),
        credit_history=prefilter_by_keys(sources.credit_history, affected_ids),
        mobile_money_transactions=prefilter_by_keys(
            sources.mobile_money_transactions, affected_ids
        ),
    )
    return features.build_feature_table(affected_sources)


def recompute_affected_totals(credits: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute lifetime totals for only the borrowers in ``updates``.

    Totals are fully re-aggregated rather than adjusted by a delta, because a correction can lower a maximum.
    """
    affected_ids = updates.select(APPLICANT_ID).distinct()
    return history.compute_lifetime_totals(
        prefilter_by_keys(credits, affected_ids)
    ).join(affected_ids, APPLICANT_ID)
