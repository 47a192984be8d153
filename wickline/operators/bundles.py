"""Model bundles: the artifacts needed to score a symbol, stored as DataFrames to scale to any number of symbols."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.selection import Symbols, filter_series
from wickline.schemas import MODELS, labeled_fields, numeric_columns
from wickline.settings import DEFAULT_HORIZON

LABELED_COLUMNS = numeric_columns(labeled_fields(DEFAULT_HORIZON))

_HAS_MANIFEST = (
    "(size(features) > 0 AND forall(features, name -> name IS NOT NULL)) IS TRUE"
)
_HAS_SCALER = """(size(scaler_mean) = size(features) AND forall(scaler_mean, mean -> abs(mean) < double('inf'))
    AND size(scaler_scale) = size(features)
    AND forall(scaler_scale, scale -> scale != 0 AND abs(scale) < double('inf'))) IS TRUE"""


class UnusableBundleError(ValueError):
    """Raised when a single requested symbol has no usable bundle to score with."""


@dataclass(frozen=True)
class Bundles:
    """A collection of model bundles, usually keyed by symbol.

    ``manifests`` has one row per key: the input column names in ``features``, plus ``scaler_mean`` and ``scaler_scale``
    in the same order. ``trees`` has one row per tree: key, ``model``, ``tree_id`` and ``nodes``.
    """

    manifests: DataFrame
    trees: DataFrame
    keys: tuple[str, ...] = ("symbol",)

    def of(self, symbols: Symbols) -> "Bundles":
        """Filter the bundles to the given symbols."""
        return replace(
            self,
            manifests=filter_series(self.manifests, symbols),
            trees=filter_series(self.trees, symbols),
        )

    def within(self, columns: Sequence[str]) -> "Bundles":
        """Drop the bundles whose manifest lists a feature that is not in ``columns``."""
        return replace(
            self, manifests=self.manifests.filter(_count_unknown_features(columns) == 0)
        )

    def trained_on(self, profile: str) -> "Bundles":
        """Filter the bundles to those trained on the given feature profile."""
        return replace(
            self, manifests=self.manifests.filter(F.col("profile") == profile)
        )

    def counting_absent(self, columns: Sequence[str]) -> "Bundles":
        """Add ``n_absent`` to the manifests: the number of their features missing from ``columns``."""
        return replace(
            self,
            manifests=self.manifests.withColumn(
                "n_absent", _count_unknown_features(columns)
            ),
        )

    def by_profile(self) -> dict[str, "Bundles"]:
        """Group the bundles by the feature profile they were trained on."""
        profiles = [
            row["profile"]
            for row in self.manifests.select("profile").distinct().collect()
        ]
        return {profile: self.trained_on(profile) for profile in profiles}

    def sound_manifests(self) -> DataFrame:
        """Return the manifests that have a valid feature list and a matching scaler."""
        return self.manifests.filter(f"{_HAS_MANIFEST} AND {_HAS_SCALER}")

    def known_trees(self) -> DataFrame:
        """Return the trees of the models in ``MODELS``, ignoring stale trees stored under other model names."""
        return self.trees.filter(F.col("model").isin(*MODELS))

    def usable_manifests(self) -> DataFrame:
        """Return the valid manifests that have at least one model."""
        model_keys_df = self.known_trees().select(*self.keys).distinct()
        return self.sound_manifests().join(model_keys_df, list(self.keys), "left_semi")

    def inventory(self, columns: Sequence[str] = LABELED_COLUMNS) -> DataFrame:
        """Summarize each bundle's contents, first missing component (``status``) and features not in ``columns``."""
        model_names_sql = ", ".join(
            f"IF(bool_or(model = '{model}'), '{model}', NULL)" for model in MODELS
        )
        models_df = self.trees.groupBy(*self.keys).agg(
            F.expr(f"concat_ws(',', {model_names_sql}) AS models"),
            F.count_if(F.col("model").isin(*MODELS)).alias("n_trees"),
        )
        status_sql = f"""CASE WHEN NOT ({_HAS_MANIFEST}) THEN 'no_manifest' WHEN NOT ({_HAS_SCALER}) THEN 'no_scaler'
                          WHEN n_trees > 0 THEN 'ok' ELSE 'no_models' END AS status"""
        return self.manifests.join(models_df, list(self.keys), "full").select(
            *self.keys,
            F.expr(status_sql),
            F.expr("coalesce(array_size(features), 0) AS n_features"),
            _count_unknown_features(columns).alias("n_unknown"),
            F.expr("coalesce(models, '') AS models"),
            F.expr("coalesce(n_trees, 0) AS n_trees"),
        )

    def with_status(
        self,
        symbols: DataFrame,
        columns: Sequence[str] | None = None,
        profile: str | None = None,
    ) -> DataFrame:
        """Add a ``status`` column indicating whether each symbol can be scored.

        If ``columns`` is given, it must contain every feature in the manifest. If ``profile`` is given, the bundle must
        have been trained on it.
        """
        has_unknown_sql = "FALSE" if columns is None else "n_unknown > 0"
        status = F.expr(
            f"IF(status != 'no_manifest' AND {has_unknown_sql}, 'unknown_feature', status)"
        )
        status_df = self.inventory(columns or LABELED_COLUMNS)
        if profile is not None:
            status_df = status_df.join(
                self.manifests.select("symbol", "profile"), "symbol", "left"
            )
            status = F.when(
                (status == "ok") & (F.col("profile") != profile), "other_profile"
            ).otherwise(status)
        status_df = status_df.select("symbol", status.alias("status"))
        return symbols.join(status_df, "symbol", "left").fillna(
            {"status": "no_manifest"}
        )

    def require(
        self,
        symbol: str,
        columns: Sequence[str] | None = None,
        profile: str | None = None,
    ) -> "Bundles":
        """Return the bundle for one symbol, or raise ``UnusableBundleError`` with the reason it is unusable."""
        bundle = self.of(symbol)
        symbol_df = self.manifests.sparkSession.range(1).select(
            F.lit(symbol).alias("symbol")
        )
        status = bundle.with_status(symbol_df, columns, profile).first()["status"]
        if status != "ok":
            raise UnusableBundleError(f"{symbol!r} can't be scored: {status}")
        return bundle


def _count_unknown_features(columns: Sequence[str]) -> Column:
    known_columns_sql = ", ".join(f"'{name}'" for name in columns)
    return F.expr(
        f"coalesce(array_size(filter(features, name -> (name IN ({known_columns_sql})) IS NOT TRUE)), 0)"
    )
