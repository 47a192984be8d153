"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from tests import market
from wickline.functions.indicators import sma
from wickline.kernels.averages import Ema
from wickline.operators.blocks import join_lookup
from wickline.operators.indicators import compute_batch_features, with_indicators
from wickline.operators.selection import filter_series
from wickline.queries.catalog import QUERIES
from wickline.session import get_checkpoint_dir
from wickline.settings import BLOCK_ROWS, BROADCAST_ROWS
from wickline.sources.tables import read_candles


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name", ["sma", "rsi", "bollinger_bands", "forward_labels", "confusion_matrix"]
)
def test_bounded_windows_run_in_jvm_and_prune_columns(spark, data_root, explain, name):
    plan = explain(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert not re.search(
        "Arrow|Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )
    assert not re.search("ReadSchema:.*volume", plan)


def test_deduplicates_before_shuffle_and_pushes_down_filters(spark, data_root, explain):
    plan = explain(
        compute_batch_features(
            filter_series(read_candles(spark, str(data_root / "sf0.001")), "AAA", "4h")
        )
    )
    assert "row_number(), 1, Partial" in plan
    scans = re.findall("PushedFilters: .*", plan)
    assert scans and all(
        "EqualTo(symbol,AAA)" in scan and "EqualTo(timeframe,4h)" in scan
        for scan in scans
    )


@pytest.mark.parametrize("name", ["training_matrix"])
def test_wide_table_is_checkpointed_once(spark, data_root, monkeypatch, name):
    df_class = type(spark.range(1))
    checkpointed_columns = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.append(df.columns) or original_checkpoint(df),
    )
    QUERIES[name](spark, str(data_root / "sf0.001"))
    assert sum("macd" in columns for columns in checkpointed_columns) == 1


def test_skewed_series_is_spread_across_partitions(spark, configure):
    configure(BLOCK_ROWS.key, 500)
    skewed_df = spark.sql(
        "SELECT 'HOT' AS symbol, '1s' AS timeframe, timestamp_seconds(id) AS open_time, 1D AS close FROM range(60000)"
    )
    partition_sizes = (
        with_indicators(skewed_df, sma(50), Ema(50))
        .groupBy(F.spark_partition_id())
        .agg(F.count("ema_50"))
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 60_000
        and max(size for _, size in partition_sizes) < 15_000
    )


@pytest.mark.parametrize(("bound", "broadcasts"), [(2, True), (1, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, configure, explain, bound, broadcasts
):
    configure(BROADCAST_ROWS.key, bound)
    lookup_df = spark.sql("VALUES ('AAA', 1), ('BBB', 2) AS t(symbol, extra)")
    joined_df = join_lookup(
        market.table(spark, "candles", market.make_candles([1.0, 2.0])),
        lookup_df,
        ["symbol"],
    )
    assert ("Broadcast" in explain(joined_df)) == broadcasts
    assert joined_df.select("extra").collect() == [(1,), (1,)]


def test_filtering_stage_by_series_prunes_partitions(spark, workspace, explain):
    workspace.bars.replace(market.table(spark, "candles", market.make_candles([1.0])))
    assert re.search(
        "PartitionFilters: .*AAA", explain(filter_series(workspace.bars.read(), "AAA"))
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
