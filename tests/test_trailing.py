"""Tests for rolling windows computed together with EMAs, and for the config defaults used when writing stages."""

from wickline.operators.indicators import BATCH, with_indicators
from wickline.session import by_default
from wickline.settings import BLOCK_ROWS


def test_rolling_stats_with_emas_avoid_sliding_frames_and_match_sql_exactly(
    spark, configure, capsys
):
    configure(BLOCK_ROWS.key, 70)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 33)
    candles_df = spark.sql(
        """SELECT string(id DIV 390) AS symbol, '1s' AS timeframe, timestamp_seconds(id) AS open_time,
                  CASE WHEN id = 90 THEN NULL WHEN id = 160 THEN 0 WHEN id IN (230, 231) THEN 1.5e308
                       WHEN id BETWEEN 300 AND 330 THEN 0.1 ELSE 100 + sin(id) END AS close FROM range(400)"""
    )
    sql_only_df = with_indicators(candles_df, *BATCH.windowed)
    with_emas_df = with_indicators(candles_df, *BATCH.indicators)
    with_emas_df.explain("formatted")
    assert "stddev" not in capsys.readouterr().out
    assert with_emas_df.columns[: len(sql_only_df.columns)] == sql_only_df.columns
    assert sorted(with_emas_df.select(*sql_only_df.columns).collect()) == sorted(
        sql_only_df.collect()
    )


def test_defaults_apply_until_last_context_exits_and_do_not_override_session_conf(
    spark, configure
):
    configure("spark.wickline.own", "own")
    defaults = dict.fromkeys(["spark.wickline.own", "spark.wickline.free"], "default")
    with by_default(spark, defaults):
        with by_default(spark, defaults):
            pass
        assert [spark.conf.get(key) for key in defaults] == ["own", "default"]
    assert [spark.conf.get(key, None) for key in defaults] == ["own", None]
