"""Tests for reading responses and files, and for the overwrite and recovery guarantees of stages and keyed tables."""

import struct
from dataclasses import replace
from pathlib import Path

import pytest

from tests import market
from tests.compare import assert_tables_equal
from wickline.operators.candles import deduplicate_candles
from wickline.plans import features, ingest
from wickline.schemas import RAW_FIELDS
from wickline.session import get_parallelism
from wickline.settings import BLOCK_ROWS, LabelConfig
from wickline.sources.responses import validate_responses
from wickline.sources.stages import Stage
from wickline.sources.tables import read_validated_table
from wickline.workspace import Workspace

ROW = '[1, "1", "1", "1", "1", "1", 2, "1", 1, "1", "1", "0"]'
# Synthetic response bodies mapped to their expected status. Most are deliberately malformed.
BODIES = {
    f" [ {ROW} ,\n{ROW} ] ": "ok",
    "[ ]": "empty",
    f"[{ROW}] trailing": "bad_json",
    f'[{ROW}],[["end"]]] trailing': "bad_json",
    f"[{ROW},]": "bad_json",
    f"[{ROW}": "bad_json",
    f"[{ROW}]]": "bad_json",
    f"[{ROW}]".replace('"', "'"): "bad_json",
    f"[{ROW}]".replace('"0"', "NaN"): "bad_json",
    '"[]"': "bad_json",
    "{}": "bad_json",
    "7": "bad_json",
    f"[{ROW}, 7]": "bad_row",
    f"[{ROW}, {{}}]": "bad_row",
    f'[{ROW}, ""]': "bad_row",
    f"[{ROW}]".replace("[1,", "[1e0,"): "bad_row",
    f"[{ROW}]".replace("[1,", "[true,"): "bad_row",
    f"[{ROW}]".replace("2,", "100000000000001,"): "bad_row",
    f"[{ROW}]".replace("2,", "100000000000000,"): "ok",
}


def make_landing_df(spark, *series):
    return market.table(spark, "candles", sum(series, []))


def list_symbol_files(stage: Stage, symbol: str) -> set[Path]:
    return set(Path(stage.path).glob(f"symbol={symbol}/*/part-*"))


def test_valid_response_must_be_single_json_array_of_rows(spark):
    responses = [market.make_response(body) for body in BODIES]
    validated_df = validate_responses(market.table(spark, "kline_payloads", responses))
    statuses = dict(validated_df.select("fetch_id", "status").collect())
    assert {
        response["body"]: statuses[response["fetch_id"]] for response in responses
    } == BODIES


def test_ingest_filters_limits_quarantines_and_clears_empty_series(spark, workspace):
    rows = market.to_kline_rows(market.make_candles([1.0, 2.0, 3.0]))
    responses = [
        market.make_response(rows, symbol) for symbol in ("AAA", "BBB", "CCC")
    ] + [market.make_response("oops")]
    payloads_df = market.table(spark, "kline_payloads", responses)
    skipped_df = ingest.ingest_responses(
        workspace, payloads_df, ["AAA", "BBB", "ZZZ"], "4h", limit=2
    )
    assert skipped_df.collect() == [("ZZZ", "no_good_response")]
    assert workspace.refused_fetches.read().select("body", "reason").collect() == [
        ("oops", "bad_json")
    ]
    assert workspace.raw.read().count() == 4

    ingest.ingest_responses(
        workspace,
        market.table(spark, "kline_payloads", [*responses, market.make_response([])]),
        "AAA",
    )
    assert sorted(workspace.raw.read().select("symbol", "close").collect()) == [
        ("BBB", 2.0),
        ("BBB", 3.0),
    ]
    assert workspace.refused_fetches.read().count() == 1


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_stage_overwrites_only_written_partitions(spark, tmp_path, file_format):
    stage = Stage(spark, str(tmp_path / "stage"), RAW_FIELDS, file_format)
    assert stage.read().count() == 0
    unchanged_series = [
        market.make_candles([1 / 3, None], symbol, "1d")
        for symbol in ("KEPT", "007", "", *market.SPECIAL_CHAR_SYMBOLS)
    ]
    unchanged_series += [market.make_candles([1e-9], timeframe="1m")]
    stage.replace(
        make_landing_df(
            spark, market.make_candles([1.0] * 3, timeframe="1M"), *unchanged_series
        )
    )
    files_before = list_symbol_files(stage, "KEPT")
    new_series = market.make_candles([2.0], timeframe="1M")
    for _ in range(2):
        stage.replace(make_landing_df(spark, new_series))
    assert_tables_equal(
        stage.read(),
        make_landing_df(spark, new_series, *unchanged_series).select(*RAW_FIELDS),
    )
    assert files_before and list_symbol_files(stage, "KEPT") == files_before


def test_failed_write_leaves_stage_unchanged(spark, workspace):
    candles_df = make_landing_df(
        spark, market.make_candles([1.0, 2.0]), market.make_candles([3.0], "BBB")
    ).select(*RAW_FIELDS)
    workspace.bars.replace(candles_df)
    failing_df = candles_df.repartition(2).filter(
        "IF(close + rand() < 3, true, raise_error('lost'))"
    )
    with pytest.raises(Exception, match="lost"):
        workspace.bars.replace(failing_df, clustered=True)
    assert_tables_equal(workspace.bars.read(), candles_df)


def test_csv_part_files_of_long_series_are_in_time_order(spark, configure, tmp_path):
    configure(BLOCK_ROWS.key, 16)
    stage = Stage(spark, str(tmp_path / "stage"), RAW_FIELDS, "csv")
    stage.replace(
        make_landing_df(
            spark,
            market.make_candles(market.generate_closes(300), timeframe="1s")[::-1],
        )
    )
    parts = [
        part.read_text().splitlines()
        for part in sorted(list_symbol_files(stage, "AAA"))
    ]
    lines = [line for part in parts for line in part[1:]]
    assert len(parts) > 1 and {part[0] for part in parts} == {market.HEADER}
    assert len(lines) == 300 and lines == sorted(lines)


def test_csv_folder_job_quarantines_bad_lines_and_reports_skipped_symbols(
    spark, workspace, tmp_path
):
    lines = market.to_csv_lines(market.make_candles(market.generate_closes(60)))
    # Synthetic bad records: a truncated line and a line that conflicts with another.
    truncated_line = lines[1][:30]
    conflicting_line = lines[0][:-1] + "7"
    (tmp_path / "Ω A_4h_raw.csv").write_text(
        "\n".join([market.HEADER, *lines, lines[2], truncated_line, conflicting_line])
    )
    skipped_df = features.process_csv_folder(workspace, str(tmp_path), ["Ω A", "ZZZ"])
    assert skipped_df.collect() == [("ZZZ", "no_raw_file")]
    rejection_reasons = dict(
        workspace.refused_lines.read().select("line", "reason").collect()
    )
    assert rejection_reasons == {
        truncated_line: "malformed",
        conflicting_line: "conflict",
        lines[0]: "conflict",
    }
    assert workspace.processed.read().count() == 59 - 55


def test_keyed_table_ignores_uncommitted_writes_and_survives_compaction(
    spark, workspace
):
    table = workspace.keyed("table", {"key": "int", "value": "string"}, ("key",))
    table.upsert(spark.sql("VALUES (1, 'old'), (2, 'kept') AS t(key, value)"))
    table.upsert(spark.sql("VALUES (1, string(NULL)) AS t(key, value)"))
    table.upsert(spark.sql("VALUES (2, 'half written') AS t(key, value)"))
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert dict(table.read().drop("revision").collect()) == {1: None, 2: "kept"}

    table.compact()
    assert table.upsert(spark.sql("VALUES (3, 'new') AS t(key, value)")) == 2
    assert sorted(table.versions().collect()) == [
        (1, None, 1),
        (2, "kept", 0),
        (3, "new", 2),
    ]


def test_auto_compacting_table_reads_few_directories_and_supports_time_travel(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("wickline.sources.keyed.FOLD_EVERY", 2)
    table = replace(
        workspace.keyed("table", {"key": "int", "value": "int"}, ("key",)), folds=True
    )
    for i in range(7):
        table.upsert(spark.sql(f"SELECT {i % 5} AS key, {i} AS value"))
    assert len({Path(file).parent for file in table.versions().inputFiles()}) == 3
    for before_revision in (3, 6, 7):
        assert dict(table.read(before_revision).drop("revision").collect()) == {
            i % 5: i for i in range(before_revision)
        }


def test_upsert_history_is_idempotent(spark, workspace):
    tables = market.make_dirty_market_data()
    payloads_df = market.table(spark, "kline_payloads", tables["kline_payloads"])
    ingest.initialize_history(
        workspace, market.table(spark, "candles", tables["candles"])
    )
    ingest.upsert_history(workspace, payloads_df)
    first_upsert_df = workspace.history.read().select(*RAW_FIELDS)
    ingest.upsert_history(workspace, payloads_df)
    assert_tables_equal(workspace.history.read().select(*RAW_FIELDS), first_upsert_df)


def test_incremental_update_deletes_rows_and_skips_unchanged_series(spark, workspace):
    short_series = market.make_candles(market.generate_closes(56))
    unchanged_series = market.make_candles(market.generate_closes(57), "QUIET")
    features.update_labeled(
        workspace, make_landing_df(spark, short_series, unchanged_series)
    )
    files_before = list_symbol_files(workspace.labeled, "QUIET")
    assert workspace.labeled.read().count() == 3

    updated_df = make_landing_df(
        spark,
        short_series,
        unchanged_series,
        [market.make_candle_version(short_series[20], 999 * market.HOUR, close=None)],
    )
    assert features.update_labeled(workspace, updated_df).select(
        "symbol", "n_new"
    ).collect() == [("AAA", 1)]
    assert workspace.labeled.read().select("symbol").collect() == [("QUIET",)] * 2
    assert list_symbol_files(workspace.labeled, "QUIET") == files_before
    assert features.update_labeled(workspace, updated_df).count() == 0


def test_incremental_update_with_lag_picks_up_late_rows(spark, workspace):
    on_time_series = market.make_candles(market.generate_closes(57))
    late_series = market.make_candles(market.generate_closes(56), "SLOW")
    features.update_labeled(workspace, make_landing_df(spark, on_time_series))
    assert (
        features.update_labeled(
            workspace, make_landing_df(spark, on_time_series, late_series)
        ).count()
        == 0
    )
    features.update_labeled(
        workspace,
        make_landing_df(spark, on_time_series, late_series),
        lag=5 * market.HOUR,
    )
    assert dict(workspace.labeled.read().groupBy("symbol").count().collect()) == {
        "AAA": 2,
        "SLOW": 1,
    }


def test_rejects_mismatched_schemas(spark, workspace, tmp_path):
    candles_df = make_landing_df(spark, market.make_candles(market.generate_closes(57)))
    candles_df.drop("volume").write.parquet(str(tmp_path / "candles.parquet"))
    with pytest.raises(ValueError, match="volume should be double but is missing"):
        read_validated_table(spark, str(tmp_path), "candles")
    features.build_processed(workspace, deduplicate_candles(candles_df))
    with pytest.raises(ValueError, match="future_return_3"):
        features.build_labeled(Workspace(spark, workspace.root, LabelConfig(horizon=3)))


def test_stage_file_listing_batches_partitions_per_task(spark, workspace):
    candles_df = make_landing_df(
        spark,
        *[
            market.make_candles([1.0], f"S{i}")
            for i in range(get_parallelism(spark) + 40)
        ],
    )
    workspace.bars.replace(candles_df)
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", workspace.root)
    try:
        result_df = workspace.bars.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_tables_equal(result_df, candles_df.select(*RAW_FIELDS))
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(workspace.root)
    assert [
        tracker.getStageInfo(stage_id).numTasks
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ] == [get_parallelism(spark)]
    assert spark.conf.getAll == original_conf


def test_new_stage_is_created_atomically(spark, workspace):
    candles_df = make_landing_df(
        spark, market.make_candles([1.0, 2.0]), market.make_candles([3.0], "BBB")
    ).select(*RAW_FIELDS)
    failing_df = candles_df.repartition(2).filter(
        "IF(close + rand() < 3, true, raise_error('lost'))"
    )
    with pytest.raises(Exception, match="lost"):
        workspace.bars.replace(failing_df, clustered=True)
    assert not Path(workspace.bars.path).exists()
    workspace.bars.replace(candles_df)
    assert_tables_equal(workspace.bars.read(), candles_df)


def test_short_series_is_single_file_and_corruption_is_detected(spark, workspace):
    workspace.bars.replace(make_landing_df(spark, market.make_candles([1 / 7])))
    (file,) = Path(workspace.bars.path).glob("symbol=AAA/*/*")
    # Simulate corruption by changing one stored price in place.
    file.write_bytes(
        file.read_bytes().replace(struct.pack("<d", 1 / 7), struct.pack("<d", 1 / 9), 1)
    )
    with pytest.raises(Exception, match="CRC|FAILED_READ_FILE"):
        workspace.bars.read().collect()
