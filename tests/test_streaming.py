"""Tests that streaming output matches the batch result over the input so far, after every micro-batch and restart."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from tests import market
from tests.compare import assert_tables_equal, run_sql
from wickline.operators.requests import flatten_responses
from wickline.queries import streams, streams_sql
from wickline.settings import BATCH_BYTES, BLOCK_ROWS
from wickline.sources.tables import read_bundles, stream_table
from wickline.streaming import candles, trades
from wickline.streaming.accuracy import daily_accuracy
from wickline.streaming.jobs import run_stream_job
from wickline.streaming.replay import TableReplay, compute_even_split_times
from wickline.streaming.sinks import await_all_queries
from wickline.streaming.tables import LiveTables

MINUTE = timedelta(minutes=1)


@pytest.fixture
def tables(workspace) -> LiveTables:
    return LiveTables(workspace)


@pytest.fixture
def deliver(spark, workspace, tmp_path):
    """Return a function that appends rows to source tables and runs a job until all available input is processed."""

    def append_and_run(job: str, **rows_by_table: list[dict]) -> None:
        for table_name, rows in rows_by_table.items():
            market.append_file(tmp_path, table_name, rows)
        run_stream_job(
            job,
            workspace,
            str(tmp_path),
            lambda: read_bundles(spark, str(tmp_path)),
            "4h",
        )

    return append_and_run


@pytest.fixture
def assert_holds(tmp_path):
    def assert_matches_sql(df, sql: str) -> None:
        expected = run_sql(tmp_path, sql)
        assert_tables_equal(df.select(*expected.column_names), expected)

    return assert_matches_sql


def split_by_arrival(
    rows: list[dict], arrival_col: str, n_batches: int
) -> list[list[dict]]:
    rows = sorted(rows, key=lambda row: row[arrival_col])
    return [
        rows[len(rows) * i // n_batches : len(rows) * (i + 1) // n_batches]
        for i in range(n_batches)
    ]


def make_out_of_order_candles() -> list[dict]:
    """Return five hours of one-minute candles delayed by up to 70 minutes, some arriving after their own correction."""
    closes = market.generate_closes(300)
    closes[100:103] = [None, float("nan"), 0.0]
    rows = market.make_candles(closes, timeframe="1m")
    rows = [
        row | {"ingested_at": row["ingested_at"] + i * 37 % 71 * MINUTE}
        for i, row in enumerate(rows)
    ]
    return rows + [
        market.make_candle_version(
            row, 40 * MINUTE, close=None if row is rows[198] else 101.0
        )
        for row in rows[::9]
    ]


def test_features_handle_late_and_corrected_candles_with_bounded_state(
    tables, deliver, assert_holds
):
    rows = make_out_of_order_candles() + [
        market.make_candle_version(market.make_candles([1.0])[0], -market.HOUR)
    ]
    for batch in split_by_arrival(rows, "ingested_at", 5):
        deliver("features", candles=batch)
        assert_holds(tables.features.read(), streams_sql.STREAM_FEATURES)
    assert {row["reason"] for row in tables.refused_candles.read().collect()} == {
        "late",
        "unfinished",
    }
    state_table = LiveTables.states(tables.features, candles.SERVING_SPEC.state_fields)
    assert state_table.read().selectExpr("size(tail)").first()[0] <= 49 + 61


def test_replayed_batch_is_idempotent(tables, deliver, assert_holds):
    first_batch, second_batch = split_by_arrival(
        make_out_of_order_candles(), "ingested_at", 2
    )
    deliver("labels", candles=first_batch)
    count_before = tables.labels.versions().count()
    for commit_file in Path(tables.labels.path, "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    deliver("labels")
    assert tables.labels.versions().count() == count_before
    deliver("labels", candles=second_batch)
    assert_holds(tables.labels.read(), streams_sql.STREAM_LABELS)


def test_batch_interrupted_after_state_write_is_reprocessed(
    tables, deliver, assert_holds
):
    first_batch, second_batch, third_batch = split_by_arrival(
        make_out_of_order_candles(), "ingested_at", 3
    )
    deliver("labels", candles=first_batch)
    deliver("labels", candles=second_batch)
    max(Path(tables.labels.path).glob("*/_SUCCESS")).unlink()
    for commit_file in Path(tables.labels.path, "_checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    deliver("labels", candles=third_batch)
    assert_holds(tables.labels.read(), streams_sql.STREAM_LABELS)


@pytest.mark.parametrize("job", ["features", "labels"])
def test_candles_delivered_out_of_arrival_order_are_included(
    tables, deliver, assert_holds, job
):
    rows = market.make_candles(market.generate_closes(150))
    in_order_rows = market.make_candles(market.generate_closes(150, 1), "STEADY")
    out_of_order_rows = [rows[3], market.make_candle_version(rows[9], close=90.0)]
    for batch in (
        rows[:3] + rows[4:120] + in_order_rows[:100],
        out_of_order_rows + in_order_rows[100:120],
        rows[120:] + in_order_rows[120:],
    ):
        deliver(job, candles=batch)
    assert_holds(
        getattr(tables, job).read(), getattr(streams_sql, f"STREAM_{job.upper()}")
    )


def test_accuracy_reflects_updated_votes_and_retracted_labels(
    tables, deliver, assert_holds
):
    rows = make_out_of_order_candles()
    votes = [
        market.make_vote(row, ("rf", "xgb")[i % 2], i % 3)
        for i, row in enumerate(rows * 2)
    ]
    for candle_batch, vote_batch in zip(
        split_by_arrival(rows, "ingested_at", 3), (votes[400:], [], votes[:400])
    ):
        deliver("accuracy", candles=candle_batch, vote_log=vote_batch)
        assert_holds(daily_accuracy(tables), streams_sql.STREAM_MODEL_ACCURACY)


def test_signals_use_last_complete_row_after_state_eviction(
    tables, deliver, assert_holds
):
    closes = market.generate_closes(52) + [None, *market.generate_closes(30)] * 4
    rows = market.make_candles(closes) + market.make_candles(closes[:5], "BARE")
    deliver(
        "signals",
        model_bundles=[market.make_bundle("AAA")],
        model_trees=market.make_stumps("AAA"),
        candles=[],
    )
    for batch in split_by_arrival(rows, "ingested_at", 3):
        deliver("signals", candles=batch)
    assert_holds(
        tables.signals.read().where("status = 'ok'"), streams_sql.STREAM_SIGNALS
    )
    unscored_df = (
        tables.signals.read()
        .where("status != 'ok'")
        .select("symbol", "status", "signal", "confidence")
    )
    assert unscored_df.collect() == [("BARE", "no_bundle", None, None)] * 5
    assert dict(tables.bundle_statuses.read().drop("revision").collect()) == {
        "AAA": "ok",
        "BARE": "no_manifest",
    }


def test_trades_to_features_pipeline_handles_future_dated_trade(
    tables, deliver, assert_holds
):
    for batch in split_by_arrival(
        market.make_dirty_market_data()["trades"], "received_at", 4
    ):
        deliver("bar-features", trades=batch)
    assert_holds(trades.read_finalized_bars(tables), streams_sql.STREAM_OHLCV_BARS)
    assert_holds(tables.bar_features.read(), streams_sql.STREAM_TRADES_TO_FEATURES)
    assert dict(tables.refused_trades.read().groupBy("reason").count().collect()) == {
        "invalid": 5,
        "late": 2,
    }
    assert (
        trades.read_finalized_bars(tables, market.START + 9 * market.HOUR).count() == 4
    )


@pytest.mark.parametrize(("batch_bytes", "n_batches"), [(1, 3), (2**30, 1)])
def test_unordered_files_do_not_lose_trades(
    tables, deliver, assert_holds, configure, tmp_path, batch_bytes, n_batches
):
    configure(BATCH_BYTES.key, batch_bytes)
    rows = market.make_dirty_market_data()["trades"]
    random.Random(0).shuffle(rows)
    for i in range(3):
        market.append_file(tmp_path, "trades", rows[i::3])
    deliver("bars")
    assert tables.bars.next_revision() == n_batches
    assert_holds(trades.read_finalized_bars(tables), streams_sql.STREAM_OHLCV_BARS)
    n_aggregated_trades = (
        tables.bars.read().groupBy().sum("number_of_trades").first()[0]
    )
    assert n_aggregated_trades + tables.refused_trades.read().count() == len(
        {(row["symbol"], row["trade_id"]) for row in rows}
    )


def test_stale_response_does_not_overwrite_newer_response(
    tables, deliver, assert_holds
):
    responses = market.make_dirty_market_data()["kline_payloads"]
    older_response = market.make_response(
        market.to_kline_rows(market.make_candles([1.0, 2.0])), "NEW"
    )
    newer_response = market.make_response(
        market.to_kline_rows(market.make_candles([3.0])), "NEW"
    )
    for batch in ([newer_response, *responses[5:]], [older_response, *responses[:9]]):
        deliver("ingest", kline_payloads=batch)
    assert_holds(tables.raw.read(), streams_sql.STREAM_INGEST_KLINES)
    assert tables.refused_fetches.read().count() == 16


def test_duplicate_request_gets_single_response(tables, deliver, assert_holds):
    valid_request = market.make_request("AAA", market.generate_closes(60))
    invalid_request = market.make_request(None, None)
    deliver(
        "answers",
        model_bundles=[market.make_bundle("AAA")],
        model_trees=market.make_stumps("AAA"),
        signal_requests=[valid_request],
    )
    deliver("answers", signal_requests=[])
    deliver(
        "answers", signal_requests=[invalid_request, valid_request, invalid_request]
    )
    assert_holds(
        flatten_responses(tables.responses.versions()),
        streams_sql.STREAM_REQUEST_SIGNALS,
    )


def test_running_stream_emits_row_per_candle_and_hot_swaps_bundles(
    spark, configure, tmp_path
):
    rows = market.make_candles(market.generate_closes(450)) + market.make_candles(
        market.generate_closes(450), "UNWATCHED"
    )
    data_dir = market.write_tables(
        tmp_path, candles=rows, watchlist=[{"symbol": "AAA"}]
    )
    retrain_at = [rows[150]["ingested_at"], rows[280]["ingested_at"]]
    result = (
        streams.stream_bundle_swap(spark, data_dir, retrain_at)
        .toArrow()
        .sort_by("open_time")
    )
    assert result["open_time"].to_pylist() == [row["open_time"] for row in rows[:450]]
    assert result["bundle_revision"].to_pylist() == [None] * 150 + [0] * 130 + [1] * 170
    assert (
        result["status"].to_pylist() == ["no_bundle"] * 150 + ["ok"] * 300
        and result["signal"].null_count == 150
    )
    labeled_pdf = (
        result[150:]
        .to_pandas()
        .merge(run_sql(data_dir, streams_sql.STREAM_LABELS).to_pandas())
    )
    assert (labeled_pdf["vote_rf"] == labeled_pdf["label"]).mean() > 0.8
    configure(BLOCK_ROWS.key, 40)
    configure(BATCH_BYTES.key, 1)
    assert_tables_equal(streams.stream_bundle_swap(spark, data_dir, retrain_at), result)


def test_replay_delivers_each_row_once_across_split_times(spark, tmp_path):
    candles_df = market.table(
        spark, "candles", market.make_candles([1.0] * 91, timeframe="1h")
    )
    replay = TableReplay(
        candles_df,
        "ingested_at",
        [market.START, *compute_even_split_times(candles_df, "ingested_at", 3)],
        str(tmp_path),
    )
    assert [replay.arrived().count() for _ in replay] == [0, 30, 60, 91]


def test_query_failure_stops_other_queries(spark, tables, tmp_path):
    market.append_file(tmp_path, "candles", market.make_candles([1.0]))
    stream_df = stream_table(spark, str(tmp_path), "candles")
    trigger = {"processingTime": "1 second"}
    failing_query = candles.start_signals_stream(
        tables, stream_df, lambda: 1 / 0, trigger=trigger
    )
    queries = [
        candles.start_rejected_candles_stream(tables, stream_df, trigger),
        failing_query,
    ]
    with pytest.raises(Exception, match="division by zero"):
        await_all_queries(queries)
    assert not any(query.isActive for query in queries)
