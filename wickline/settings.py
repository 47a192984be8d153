"""Run configuration: labeling, split and model settings, and job size limits."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

DEFAULT_TIMEFRAME = "4h"
DEFAULT_HORIZON = 6
# Maximum number of candles per exchange response.
FETCH_LIMIT = 1000
# Maximum number of training rows per model. A full-depth forest fitted on this many rows takes about 200 MB.
MAX_TRAIN_ROWS = 50_000


@dataclass(frozen=True)
class LabelConfig:
    """Thresholds for labeling a candle as a pump or a crash, based on its return over the next ``horizon`` candles."""

    horizon: int = DEFAULT_HORIZON
    pump_threshold: float = 0.03
    crash_threshold: float = -0.03

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(
                f"The horizon must be at least one candle, not {self.horizon}"
            )


@dataclass(frozen=True)
class SplitConfig:
    """The holdout fractions of each series and the number of rows excluded before each split boundary.

    If a series has more than ``max_train_rows`` training rows, its models are fitted on a deterministic random sample
    of that size.
    """

    test_share: float = 0.15
    validation_share: float = 0.10
    gap: int = 0
    max_train_rows: int = MAX_TRAIN_ROWS

    def __post_init__(self) -> None:
        has_train_rows = (
            self.test_share + self.validation_share < 1 and self.max_train_rows > 0
        )
        if (
            min(self.test_share, self.validation_share, self.gap) < 0
            or not has_train_rows
        ):
            raise ValueError(
                f"{self} must not be negative and must leave rows to train on"
            )


@dataclass(frozen=True)
class EnsembleConfig:
    """Tree ensemble hyperparameters: gradient boosting if a learning rate is set, otherwise a class-balanced forest."""

    size: int
    max_depth: int
    learning_rate: float | None = None
    min_leaf_rows: int = 1
    min_leaf_weight: float = 1e-6
    l2: float = 0.0
    bins: int = 32
    seed: int = 42

    @property
    def boosted(self) -> bool:
        return self.learning_rate is not None


# The three models in a bundle. ``size`` is the number of trees in a forest, or the number of boosting iterations.
ENSEMBLE_CONFIGS = {
    "rf": EnsembleConfig(size=200, max_depth=30),
    "xgb": EnsembleConfig(
        size=100, max_depth=6, learning_rate=0.3, min_leaf_weight=1.0, l2=1.0
    ),
    "lgbm": EnsembleConfig(
        size=100, max_depth=5, learning_rate=0.1, min_leaf_weight=1e-3, min_leaf_rows=20
    ),
}
# The market-wide forest. The depth limit keeps the model size independent of the row count.
POOLED_FOREST_CONFIG = EnsembleConfig(size=200, max_depth=6)


@dataclass(frozen=True)
class SizeLimit:
    """A size limit that can be overridden in the Spark config. It affects how work is partitioned, not the results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Number of candles from one series per window partition or scoring call.
BLOCK_ROWS = SizeLimit("spark.wickline.blockRows", 65_536)
# Maximum row count for broadcasting a per-series lookup table, whose rows are under 1 kB each.
BROADCAST_ROWS = SizeLimit("spark.wickline.broadcastRows", 50_000)
# Bytes of input files that a stream reads per micro-batch.
BATCH_BYTES = SizeLimit("spark.wickline.batchBytes", 256 * 2**20)
