"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.bundles import Bundles
from wickline.operators.candles import deduplicate_candles
from wickline.operators.selection import Symbols, filter_series
from wickline.schemas import INPUT_TABLES, Fields, to_ddl, validate_schema
from wickline.settings import BATCH_BYTES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but raise on missing columns instead of reading nulls. For jobs that persist results."""
    validate_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        INPUT_TABLES[name],
        f"table {name}",
    )
    return read_table(spark, data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's files as they arrive, in micro-batches of bounded size."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name])).option(
        "maxBytesPerTrigger", BATCH_BYTES.of(spark)
    )
    # Use a glob pattern so that the path can also be a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_candles(
    spark: SparkSession,
    data_dir: str,
    symbols: Symbols = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Read the latest version of each stored candle for the selected series."""
    return deduplicate_candles(
        filter_series(read_table(spark, data_dir, "candles"), symbols, timeframe)
    )


def read_bundles(spark: SparkSession, data_dir: str) -> Bundles:
    """Read bundles from the ``model_bundles`` and ``model_trees`` tables, with the batch profile and no revision."""
    manifests_df = read_table(spark, data_dir, "model_bundles")
    manifests_df = manifests_df.selectExpr(
        "*", "'batch' AS profile", "bigint(NULL) AS bundle_revision"
    )
    return Bundles(manifests_df, read_table(spark, data_dir, "model_trees"))


def create_empty_df(spark: SparkSession, fields: Fields) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(
            *[
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in fields.items()
            ]
        )
        .limit(0)
    )
