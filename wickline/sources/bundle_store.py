"""Storage for model bundles. Each symbol's manifest, scaler and trees are replaced atomically."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wickline.operators.blocks import broadcast_keys_if_small
from wickline.operators.bundles import Bundles
from wickline.operators.selection import filter_series
from wickline.schemas import FITTED_TREE_FIELDS, SCALER_FIELDS, SERIES_FIELDS
from wickline.sources.keyed import KeyedTable

_PROVENANCE_FIELDS = {
    "profile": "string",
    "trained_at": "timestamp",
    "n_train": "bigint",
    "n_fitted": "bigint",
}
_MANIFEST_FIELDS = SERIES_FIELDS | _PROVENANCE_FIELDS | SCALER_FIELDS


@dataclass(frozen=True)
class BundleStore:
    """Stores bundles in a manifests table and a trees table. Each save writes both under one revision, trees first.

    Readers load each symbol's latest manifest and only the trees with that revision. They never see a partial bundle
    or a stale model from an earlier save, so reads can run concurrently with a save.
    """

    spark: SparkSession
    path: str

    def save(self, bundles: Bundles, timeframe: str, profile: str = "batch") -> int:
        """Upsert the bundles by symbol, recording their training provenance, and return the new revision."""
        revision = self._trees.upsert(bundles.trees)
        provenance = {
            "timeframe": F.lit(timeframe),
            "profile": F.lit(profile),
            "trained_at": F.current_timestamp(),
        }
        return self._manifests.upsert(
            bundles.manifests.withColumns(provenance), revision
        )

    def load(self, timeframe: str | None = None) -> Bundles:
        """Load the latest bundles, optionally filtered by ``timeframe``. ``bundle_revision`` holds each one's revision."""
        manifests_df = filter_series(self._manifests.read(), timeframe=timeframe)
        # Broadcast the keys to avoid shuffling the trees, which are thousands of times larger.
        current_keys_df = broadcast_keys_if_small(
            manifests_df.select("symbol", "revision"),
            self._manifests.versions().count(),
        )
        trees_df = self._trees.versions().join(
            current_keys_df, ["symbol", "revision"], "left_semi"
        )
        return Bundles(
            manifests_df.withColumnRenamed("revision", "bundle_revision"), trees_df
        )

    @property
    def _manifests(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/manifests", _MANIFEST_FIELDS, ("symbol",)
        )

    @property
    def _trees(self) -> KeyedTable:
        fields = {"symbol": "string"} | FITTED_TREE_FIELDS
        return KeyedTable(
            self.spark, f"{self.path}/trees", fields, ("symbol", "model", "tree_id")
        )
