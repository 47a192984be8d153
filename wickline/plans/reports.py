"""The skipped-symbols report written by jobs that take a symbol filter."""

from pyspark.sql import DataFrame

from wickline.operators.selection import Symbols, find_missing_symbols
from wickline.schemas import fields_of_type
from wickline.sources.tables import create_empty_df
from wickline.workspace import Workspace


def report_skipped(
    workspace: Workspace, job_name: str, symbols: Symbols, df: DataFrame, reason: str
) -> DataFrame:
    """Write and return the requested symbols missing from ``df``. The result is empty if ``symbols`` is None."""
    if symbols is None:
        return create_empty_df(
            workspace.spark, fields_of_type(("symbol", "reason"), "string")
        )
    return workspace.report(
        f"{job_name}_skipped", find_missing_symbols(symbols, df, reason)
    )
