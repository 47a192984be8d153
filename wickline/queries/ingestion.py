"""Candle ingestion queries over exchange responses, CSV folders and the stored stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.selection import create_symbols_df
from wickline.plans import ingest
from wickline.plans.features import scan_csv_folder
from wickline.queries.inputs import restore_csv_folder
from wickline.schemas import CANDLE_FIELDS, RAW_FIELDS, SERIES_KEY
from wickline.settings import DEFAULT_TIMEFRAME
from wickline.sources.raw_csv import list_raw_files
from wickline.sources.responses import (
    audit_responses,
    decode_responses,
    validate_responses,
)
from wickline.sources.tables import read_candles, read_table
from wickline.workspace import Workspace


def kline_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid exchange responses into typed candles, flagging those that had closed at fetch time."""
    return decode_responses(
        validate_responses(read_table(spark, data_dir, "kline_payloads"))
    ).drop("fetched_at")


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's validation status and quarantine the rejected responses."""
    payloads_df = read_table(spark, data_dir, "kline_payloads")
    return audit_responses(
        ingest.validate_and_quarantine_responses(Workspace.scratch(spark), payloads_df)
    )


def ingest_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses and return the raw stage, which holds the latest valid response for each series."""
    workspace = Workspace.scratch(spark)
    ingest.ingest_responses(workspace, read_table(spark, data_dir, "kline_payloads"))
    return workspace.raw.read().select(
        *SERIES_KEY, "fetch_id", "position", *CANDLE_FIELDS
    )


def stage_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored candles to the raw stage, fully overwrite each fetched series and return the result."""
    workspace = Workspace.scratch(spark)
    ingest.write_raw_stage(workspace, read_candles(spark, data_dir))
    ingest.overwrite_fetched_series(
        workspace, read_table(spark, data_dir, "kline_payloads")
    )
    return workspace.raw.read().select(
        *RAW_FIELDS, F.expr("nvl2(fetch_id, 'fetched', 'stored') AS origin")
    )


def candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched candles into the history table and return it with each row's merge action."""
    workspace = Workspace.scratch(spark)
    ingest.initialize_history(workspace, read_table(spark, data_dir, "candles"))
    merge_revision = ingest.upsert_history(
        workspace, read_table(spark, data_dir, "kline_payloads")
    )
    action = F.expr(f"IF(revision = {merge_revision}, action, 'kept')")
    return workspace.history.read().withColumn("action", action).drop("revision")


def candle_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing table to the latest version of each candle and return the result."""
    workspace = Workspace.scratch(spark)
    ingest.compact_landing(workspace, read_table(spark, data_dir, "candles"))
    return workspace.compacted.read()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid rows of the archived raw CSV files into a single typed DataFrame."""
    return scan_csv_folder(
        Workspace.scratch(spark), restore_csv_folder(spark, data_dir)
    )


def series_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series in the archived folder based on file names, flagging those on the watchlist."""
    watchlist_df = create_symbols_df(spark, read_table(spark, data_dir, "watchlist"))
    watchlist_df = watchlist_df.withColumns(
        {"timeframe": F.lit(DEFAULT_TIMEFRAME), "watched": F.lit(True)}
    )
    files_df = list_raw_files(spark, restore_csv_folder(spark, data_dir))
    return (
        files_df.join(watchlist_df, list(SERIES_KEY), "left")
        .fillna({"watched": False})
        .select(*files_df.columns, "watched")
    )
