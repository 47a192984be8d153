"""Builders for small test tables. All symbols, prices, responses and malformed records are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.functions.timeframes import seconds_of
from wickline.schemas import (
    CANDLE_FIELDS,
    FEATURES,
    INPUT_TABLES,
    MODELS,
    OHLCV,
    SCORE_COLUMNS,
    to_ddl,
)

START = datetime(2024, 3, 14, tzinfo=UTC)
HOUR = timedelta(hours=1)
MILLISECOND = timedelta(milliseconds=1)
HEADER = ",".join(CANDLE_FIELDS)
# Symbols with characters that need special handling in file and directory names.
SPECIAL_CHAR_SYMBOLS = ("Ω/X Y", "_1000", "A+B%41")

_ids = count(1)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_TABLES[table_name])))
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        data_dir / f"{table_name}.parquet" / f"{next(_ids)}.parquet",
    )


def generate_closes(length: int, seed: int = 0, start: float = 100.0) -> list[float]:
    """Generate close prices that follow a noisy sine wave, so that labels are learnable."""
    noise = np.random.default_rng(seed).normal(0, 0.004, length)
    return (
        start * np.exp(0.07 * np.sin(np.arange(length) / 7 + seed) + noise)
    ).tolist()


def make_candles(
    closes: list, symbol: str = "AAA", timeframe: str = "4h", start: datetime = START
) -> list[dict]:
    """Build landing rows for consecutive candles, each ingested one second after it closes."""
    interval = timedelta(seconds=seconds_of(timeframe))
    rows = []
    for i, close in enumerate(closes):
        price = close if close is not None and math.isfinite(close) else 1.0
        open_time = start + i * interval
        values = (
            open_time,
            price,
            price * 1.01,
            price * 0.99,
            close,
            5.0 + i % 7,
            open_time + interval - MILLISECOND,
        )
        values += (price * 5, 10 + i % 5, 2.0 + i % 3, price * 2, 0)
        ingest_metadata = {
            "ingest_id": next(_ids),
            "ingested_at": open_time + interval + timedelta(seconds=1),
        }
        rows.append(
            {
                "symbol": symbol,
                "timeframe": timeframe,
                **dict(zip(CANDLE_FIELDS, values)),
                **ingest_metadata,
            }
        )
    return rows


def make_candle_version(
    candle: dict, delay: timedelta = timedelta(minutes=5), **overrides
) -> dict:
    """Build a newer version of a landing row, ingested ``delay`` after the candle closes."""
    return (
        candle
        | {"ingest_id": next(_ids), "ingested_at": candle["close_time"] + delay}
        | overrides
    )


def make_trade(
    trade_time: datetime,
    price,
    qty=1.0,
    symbol: str = "AAA",
    delay=timedelta(seconds=1),
    maker=False,
) -> dict:
    values = (next(_ids), symbol, trade_time, price, qty, maker, trade_time + delay)
    return dict(zip(INPUT_TABLES["trades"], values))


def to_kline_rows(candles: list[dict]) -> list[list]:
    """Convert candles to the exchange API's kline array format."""

    def serialize_field(name: str, value):
        if isinstance(value, datetime):
            return round(value.timestamp() * 1000)
        return value if name == "number_of_trades" else str(value)

    return [
        [serialize_field(name, candle[name]) for name in CANDLE_FIELDS]
        for candle in candles
    ]


def make_response(
    body,
    symbol: str = "AAA",
    timeframe: str = "4h",
    status=200,
    at: datetime = START + 900 * HOUR,
) -> dict:
    payload = json.dumps(body) if isinstance(body, list) else body
    return dict(
        zip(
            INPUT_TABLES["kline_payloads"],
            (next(_ids), symbol, timeframe, at, status, payload),
        )
    )


def to_csv_lines(candles: list[dict]) -> list[str]:
    return [",".join(str(candle[name]) for name in CANDLE_FIELDS) for candle in candles]


def make_csv_file(file_name: str, content: str | None) -> dict:
    return {"file_name": file_name, "modified_at": START, "content": content}


def make_request(coin: str | None, closes: list | None) -> dict:
    candles = closes and [
        {name: candle[name] for name in OHLCV} for candle in make_candles(closes)
    ]
    return {
        "request_id": next(_ids),
        "received_at": START,
        "coin": coin,
        "candles": candles,
    }


def make_bundle(
    symbol: str,
    features: list | None = ("rsi", "return", "macd_hist", "number_of_trades"),
    **overrides,
) -> dict:
    n_features = len(features or ())
    means = [50.0 if name == "rsi" else 0.0 for name in features or ()]
    scaler = {"scaler_mean": means, "scaler_scale": [0.5] * n_features}
    return {
        "symbol": symbol,
        "trained_at": START,
        "features": features,
        **scaler,
    } | overrides


def make_leaf(*scores) -> dict:
    return dict(zip(SCORE_COLUMNS, scores))


def split(feature_pos: int, threshold, left, right) -> dict:
    return {
        "feature_pos": feature_pos,
        "threshold": threshold,
        "left_child": left,
        "right_child": right,
    }


def make_tree(symbol: str, model: str, *nodes: dict | None) -> dict:
    return {
        "tree_id": next(_ids),
        "symbol": symbol,
        "model": model,
        "nodes": list(nodes),
    }


def make_stumps(symbol: str, models=MODELS) -> list[dict]:
    """Build two decision stumps per model that split on different features in the manifest."""
    return [
        make_tree(
            symbol,
            model,
            split(model_idx + tree_idx, 0.01, 1, 2),
            make_leaf(0.25, 0.0, 0.5 - tree_idx / 2),
            make_leaf(0.25, 0.5, 0.0),
        )
        for model_idx, model in enumerate(models)
        for tree_idx in range(2)
    ]


def make_vote(
    candle: dict, model: str, class_id, delay: timedelta = timedelta(minutes=1)
) -> dict:
    key = {name: candle[name] for name in ("symbol", "timeframe", "open_time")}
    return {
        "vote_id": next(_ids),
        **key,
        "model": model,
        "vote": class_id,
        "scored_at": candle["close_time"] + delay,
    }


def make_dirty_market_data() -> dict[str, list[dict]]:
    """Build all input tables, covering every data quality issue the jobs must handle."""
    candles = _make_dirty_candles()
    symbols = ["AAA", "FLAT", "HOLES", "REPEATS", *SPECIAL_CHAR_SYMBOLS]
    trees = [
        row
        for symbol in (*symbols[:-1], "NOSCALE", "ODDNAME", "NOROW")
        for row in make_stumps(symbol)
    ]
    trees += make_stumps(SPECIAL_CHAR_SYMBOLS[-1], ["xgb", "lgbm"]) + make_stumps(
        "NOTREES", ["RF"]
    )
    trees += [
        make_tree("AAA", "rf"),
        make_tree("AAA", "rf", split(0, 0.0, 0, 1), make_leaf(0.0, None, 0.125)),
        make_tree("AAA", "xgb", split(1, 0.0, 7, None)),
        make_tree(
            "AAA",
            "xgb",
            split(9, -5.0, 1, 2),
            split(-1, -5.0, 3, 2),
            make_leaf(9.0, 0.0, 0.0),
            make_leaf(0.0, 0.125, 0.0),
        ),
        make_tree("AAA", "lgbm", split(0, None, 1, 2), None, make_leaf(9.0, 0.0, 0.0)),
    ]
    bundles = [make_bundle(symbol) for symbol in symbols[1:]] + [
        make_bundle(
            "AAA", ["rsi", "future_return_6", "rsi", "bb_width", "label", *FEATURES[:3]]
        ),
        make_bundle("ODDNAME", ["rsi", "sma_200", "return"]),
        make_bundle("NOSCALE", scaler_scale=[1.0, 0.0, 1.0, 1.0]),
        make_bundle("NANMEAN", scaler_mean=[1.0, math.nan, None, 1.0]),
        make_bundle("SHORT", ["rsi", None]),
        make_bundle("EMPTY", []),
        make_bundle("NULL", None),
        make_bundle("NOTREES"),
    ]
    coins = (*symbols, "ODDNAME", "aaa")
    requests = [
        make_request(coin, generate_closes(length, length))
        for coin in coins
        for length in (1, 49, 50, 77)
    ]
    edge_case_closes = [
        None,
        [],
        [1.0, None, math.inf],
        [*generate_closes(60), 0.0],
        [*generate_closes(45), 0.0, *generate_closes(9)],
        [-2.0] * 55,
    ]
    requests += [
        make_request(None, generate_closes(3)),
        *(make_request("AAA", closes) for closes in edge_case_closes),
    ]
    requests += [make_request("AAA", [1.0]) | {"candles": [None]}, *requests[:3]]
    return {
        "candles": candles,
        "trades": _make_dirty_trades(),
        "kline_payloads": _make_dirty_responses(),
        "raw_csv_files": _make_dirty_files(),
        "signal_requests": requests,
        "watchlist": [
            {"symbol": symbol}
            for symbol in (*symbols, "AAA", " AAA", "ODDNAME", "SHORT", "NOROW", "NULL")
        ],
        "model_bundles": bundles,
        "model_trees": trees,
        "vote_log": _make_dirty_votes(candles),
    }


def _make_dirty_candles() -> list[dict]:
    rng = np.random.default_rng(1)
    candles_4h = make_candles(generate_closes(170))
    candles_1s = make_candles(generate_closes(200, 2), timeframe="1s")
    dirty_closes = [
        None,
        None,
        *generate_closes(70, 3),
        math.nan,
        *[None] * 30,
        math.inf,
        *generate_closes(62, 4),
    ]
    dirty_closes += [0.0, *generate_closes(25, 5), -1.0, -2.0, None]
    rows = (
        candles_4h
        + make_candles(dirty_closes, "HOLES")
        + make_candles([4.0] * 110 + generate_closes(12, 6, 4.0), "FLAT")
        + make_candles(generate_closes(55), "SHORT")
    )
    rows += make_candles(generate_closes(60, 7), timeframe="1m") + make_candles(
        generate_closes(3), timeframe="1M"
    )
    rows += [
        row | {"timeframe": "odd"}
        for row in make_candles(generate_closes(60, 8), timeframe="1h")
    ]
    # One candle short of the required history, unless duplicates are wrongly counted.
    rows += make_candles([1.0 + step for step in range(49)], "REPEATS") * 2
    sparse_candles = candles_1s[:90] + candles_1s[90::7]
    rows += [
        row | {"ingested_at": row["close_time"] + rng.random() * 1.1 * HOUR}
        for row in sparse_candles
    ]
    for seed, symbol in enumerate(
        (*SPECIAL_CHAR_SYMBOLS, "", "ODDNAME", "NOSCALE", "NOTREES", "NOROW"), start=10
    ):
        rows += make_candles(generate_closes(75, seed, 10.0 ** (seed % 4 - 2)), symbol)
    rows += [
        make_candle_version(candles_4h[60], 600 * HOUR, close=140.0),
        make_candle_version(candles_4h[70], 500 * HOUR, volume=None),
        make_candle_version(candles_4h[120], HOUR, high=0.5, volume=-1.0),
        make_candle_version(candles_4h[130], HOUR + MILLISECOND, open=math.nan),
        make_candle_version(candles_4h[-1], timedelta(0), close=90.0),
    ]
    rows += rows[::40]
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_dirty_trades() -> list[dict]:
    rows = [
        make_trade(
            START + i * 1.5 * HOUR,
            price,
            1.0 + i % 3,
            symbol,
            maker=(True, False, None)[i % 3],
        )
        for seed, symbol in enumerate(("AAA", SPECIAL_CHAR_SYMBOLS[0]))
        for i, price in enumerate(generate_closes(330, seed))
        if not 100 < i < 110
    ]
    edge_case_amounts = [
        (77.0, 1.0),
        (None, 1.0),
        (math.nan, 1.0),
        (0.0, 1.0),
        (9.0, -1.0),
    ]
    rows += [make_trade(START, price, qty) for price, qty in edge_case_amounts]
    day_end = START + 24 * HOUR - MILLISECOND
    rows += [
        make_trade(day_end, 111.0, delay=delay)
        for delay in (HOUR, HOUR + MILLISECOND, 90 * HOUR)
    ]
    rows += [
        make_trade(START + 9000 * HOUR, 55.0, delay=-8999 * HOUR),
        make_trade(START, 1.0, math.inf, "ONLYBAD"),
    ]
    return rows + rows[::25]


def _make_dirty_responses() -> list[dict]:
    rows = to_kline_rows(
        make_candles(generate_closes(12, 20), start=START + 4 * 164 * HOUR)
    )
    first = rows[0]
    edge_case_row = [
        first[0],
        " 1.5 ",
        2.5e3,
        "1E-2",
        "NaN",
        None,
        first[6],
        "1d",
        "7.0",
        [1],
        "1e999",
        " +3",
    ]
    malformed_bodies = [
        "",
        None,
        "<html>busy</html>",
        '{"code": -1}',
        "[] []",
        "[1]",
        "[null]",
        "null",
    ]
    malformed_bodies.append(json.dumps(rows)[:-9])
    malformed_rows = [
        first[:11],
        [*first, "0"],
        [str(first[0]), *first[1:]],
        [1.0e12, *first[1:]],
        [-1, *first[1:]],
    ]
    responses = [
        make_response(rows[:8], at=START),
        make_response(
            json.dumps([*rows, edge_case_row], indent=1), at=START + 4 * 175 * HOUR
        ),
        make_response(rows, status=500),
        make_response(rows, status=None),
        make_response(
            to_kline_rows(make_candles(generate_closes(5, 21))),
            "FLAT",
            at=START + 9 * HOUR,
        ),
        make_response(rows, "HOLES"),
        make_response([], "HOLES"),
        make_response(rows[:2], timeframe="1M"),
        make_response(rows[:3], SPECIAL_CHAR_SYMBOLS[0], "1d"),
    ]
    responses += [make_response(body) for body in malformed_bodies] + [
        make_response([first, row]) for row in malformed_rows
    ]
    return responses + responses[:3]


def _make_dirty_files() -> list[dict]:
    lines = to_csv_lines(make_candles(generate_closes(90, 30)))
    fields = lines[85].split(",")
    dirty_lines = [
        HEADER,
        "",
        lines[3],
        lines[5].replace(",0", ",1", 1)[:-1] + "9",
        lines[6][:40],
        lines[7] + ",0",
        lines[8].replace("2024-03-15", "2024-02-30", 1),
        lines[9].replace("+00:00", "Z"),
        '"' + lines[10],
        lines[11] + "\r" + lines[12],
        ",".join(
            [
                fields[0].replace("2024", "2025"),
                " 1e2 ",
                "n/a",
                "inf",
                "",
                *fields[5:8],
                "1.5",
                *fields[9:],
            ]
        ),
    ]
    valid_csv = "\n".join([HEADER, *lines[:60], ""])
    files = [
        make_csv_file(f"{name}_raw.csv", valid_csv)
        for name in ("Ω_P_1M", "Ω_P_1m", "_1000_4h", "A+B%41_4h")
    ]
    files += [
        make_csv_file(name, valid_csv)
        for name in ("A_4h_raw.csv.tmp", "A_4h_RAW.CSV", "_4h_raw.csv", "A__raw.csv")
    ]
    files += [
        make_csv_file("FLAT_4h_raw.csv", None),
        make_csv_file("B_4h_raw.csv", ""),
        make_csv_file("C_4h_raw.csv", HEADER),
    ]
    files += [make_csv_file("NOHEADER_4h_raw.csv", "\n".join(lines[:3]))]
    return [
        *files,
        make_csv_file(
            "AAA_4h_raw.csv",
            "\r\n".join([HEADER, *lines[:40:-1], *dirty_lines, *lines[:41]]),
        ),
    ]


def _make_dirty_votes(candles: list[dict]) -> list[dict]:
    rng = np.random.default_rng(2)
    scored_candles = [
        row
        for row in candles
        if row["symbol"] in ("AAA", "HOLES", "FLAT", *SPECIAL_CHAR_SYMBOLS)
    ]
    scored_candles += make_candles(generate_closes(4), "UNSEEN")
    rows = [
        make_vote(
            candle,
            model,
            (0, 0, 0, 1, 1, 2, None, -1)[rng.integers(8)],
            rng.integers(400) * HOUR,
        )
        for candle in scored_candles
        for model in (*MODELS, "rf", "RF")
        if rng.random() < 0.7
    ]
    return rows + rows[::30]
