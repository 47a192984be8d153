"""Tests for the outputs, errors and reports of the file-based prediction jobs."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests import market
from wickline.plans import predict
from wickline.sources.tables import read_bundles, read_candles, read_table


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    leaves = market.make_leaf(1.0, 0.0, 0.0), market.make_leaf(0.0, 1.0, 0.0)
    trade_count_tree = market.make_tree(
        "BBB", "rf", market.split(0, 1.0, 1, 2), *leaves
    )
    return market.write_tables(
        tmp_path_factory.mktemp("bundles"),
        candles=[
            row
            for symbol in ("AAA", "BBB", "ODD", "BARE")
            for row in market.make_candles(market.generate_closes(95), symbol)
        ],
        model_bundles=[
            market.make_bundle("AAA"),
            market.make_bundle("BBB", ["number_of_trades", "close"]),
            market.make_bundle("ODD", ["sma_200"]),
            market.make_bundle("NOSCALER", scaler_mean=None),
            market.make_bundle("NOTREES"),
        ],
        model_trees=[
            *market.make_stumps("AAA"),
            *market.make_stumps("ODD"),
            trade_count_tree,
        ],
        signal_requests=[
            market.make_request("BBB", [1.0]),
            market.make_request("bbb", [1.0]),
            market.make_request("BBB", []),
        ],
    )


@pytest.fixture(scope="module")
def bundles(spark, data):
    return read_bundles(spark, data)


@pytest.mark.parametrize(
    ("symbol", "message"),
    [
        ("BARE", "no_manifest"),
        ("ODD", "unknown_feature"),
        ("NOSCALER", "no_scaler"),
        ("NOTREES", "no_models"),
        ("AAA", "no 4h rows"),
    ],
)
def test_predict_symbol_raises_descriptive_error(workspace, bundles, symbol, message):
    with pytest.raises(ValueError, match=message):
        predict.predict_symbol(workspace, bundles, symbol)


@pytest.mark.parametrize(
    ("profile", "signal"), [(None, "pump"), ("serving", "neutral")]
)
def test_latest_signal_uses_bundle_profile_unless_overridden(
    spark, workspace, data, bundles, profile, signal
):
    signals_df = predict.write_latest_signals(
        workspace, read_candles(spark, data), bundles, profile=profile
    )
    assert dict(signals_df.select("symbol", "signal").collect())["BBB"] == signal
    n_absent = dict(signals_df.select("symbol", "n_absent").collect())
    assert n_absent == {
        "AAA": int(profile == "serving"),
        "BBB": int(profile == "serving"),
        "ODD": 1,
    }
    assert workspace.latest_report("signal_skipped").collect() == [
        ("BARE", "no_manifest")
    ]


def test_responses_include_votes_or_failure_reason(spark, workspace, data, bundles):
    predict.serve_requests(
        workspace, read_table(spark, data, "signal_requests"), bundles
    )
    assert workspace.responses.read().orderBy("request_id").select(
        "status", "reason", "model_votes"
    ).collect() == [
        ("ok", None, {"rf": 0}),
        ("no_model", "no_usable_bundle", None),
        ("invalid", "no_candles", None),
    ]
    assert workspace.refused_requests.read().select("reason").collect() == [
        ("no_candles",)
    ]
