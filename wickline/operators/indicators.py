"""Technical indicators on candles, and the two feature profiles used to build feature tables.

The ``batch`` profile is used for training data and the ``serving`` profile for inference requests. They differ in the
input to volatility, the initialization of moving averages, the RSI's handling of missing price changes and the unit of
the Bollinger band width.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.indicators import (
    HELPER_COLUMNS,
    RollingStatistic,
    Windowed,
    bollinger,
    forward_targets,
    returns,
    rsi,
    sma,
    volatility,
)
from wickline.functions.numbers import finite_or_null
from wickline.kernels.arrow import to_floats
from wickline.kernels.averages import Average, Ema, Macd
from wickline.kernels.trailing import compute_rolling_statistic
from wickline.operators.averages import compute_initial_states, with_averages
from wickline.operators.blocks import (
    BLOCK_COL,
    IS_OVERLAP_COL,
    BLOCK_WINDOW,
    borrowed_rows,
    repartition_by_block,
    filter_multi_block_series,
    with_block,
    drop_overlap_rows,
)
from wickline.schemas import (
    CANDLE_FIELDS,
    CANDLE_KEY,
    INDICATORS,
    OHLCV,
    RAW_FIELDS,
    SERIES_KEY,
    numeric_columns,
    processed_fields,
)
from wickline.settings import DEFAULT_HORIZON

Indicator = Windowed | Average


@dataclass(frozen=True)
class Profile:
    """A feature set definition: the candle columns to pass through and the indicators to compute."""

    name: str
    inputs: tuple[str, ...]
    windowed: tuple[Windowed, ...]
    averages: tuple[Average, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.inputs, *INDICATORS)

    @property
    def indicators(self) -> tuple[Indicator, ...]:
        return (*self.windowed, *self.averages)


BATCH = Profile(
    "batch",
    inputs=numeric_columns(CANDLE_FIELDS),
    windowed=(returns(), volatility(), sma(14), sma(50), rsi(), bollinger()),
    averages=(Ema(14), Ema(50), Macd()),
)
SERVING = Profile(
    "serving",
    inputs=OHLCV,
    windowed=(
        returns(subtract_logs=True),
        volatility(of_log_returns=False),
        sma(14),
        sma(50),
        rsi(missing_is_flat=False),
        bollinger(relative_width=False),
    ),
    averages=(Ema(14, adjusted=True), Ema(50, adjusted=True), Macd(adjusted=True)),
)
PROFILES = {profile.name: profile for profile in (BATCH, SERVING)}

SERVING_PREFIX = "serving_"
# Indicators whose values differ between the profiles even where both are non-null.
_DIVERGING_INDICATORS = (
    "volatility",
    "ema_14",
    "ema_50",
    "macd",
    "macd_signal",
    "macd_hist",
    "bb_width",
)


def with_indicators(
    candles: DataFrame,
    *indicators: Indicator,
    resume_from: DataFrame | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the given indicators to candles, which must have unique keys and finite or null close prices.

    With ``resume_from``, each series' moving averages resume from its ``STATES_COL`` in that DataFrame, and each output
    row includes the states preceding it. Otherwise, only multi-block series need a second scan of their close prices.
    To skip that scan for single-block series, pass ``source``: the stored table the candles were read from, which may
    contain multiple versions of each candle.
    """
    windowed = [
        indicator for indicator in indicators if isinstance(indicator, Windowed)
    ]
    averages = [
        indicator for indicator in indicators if not isinstance(indicator, Windowed)
    ]
    blocked_df = with_block(candles)
    closes_df = candles.select(*CANDLE_KEY, "close")
    if source is not None and resume_from is None:
        closes_df = filter_multi_block_series(closes_df, source)
    closes_df = repartition_by_block(with_block(closes_df))
    extra_dfs = (
        [compute_initial_states(closes_df, averages, resume_from)] if averages else []
    )
    if windowed:
        lookback = max(ind.behind for ind in windowed)
        lookahead = max(ind.ahead for ind in windowed)
        extra_dfs.append(borrowed_rows(closes_df, lookback, lookahead))

    df = repartition_by_block(blocked_df, *extra_dfs)
    add_averages = (
        partial(with_averages, averages=averages, keep_states=resume_from is not None)
        if averages
        else None
    )
    if windowed:
        df = drop_overlap_rows(
            with_window_indicators(df, BLOCK_WINDOW, windowed, add_averages)
        )
    elif add_averages:
        df = add_averages(df)
    added_columns = [
        name for indicator in (*windowed, *averages) for name in indicator.columns
    ]
    return df.select(
        *[
            f"`{name}`"
            for name in dict.fromkeys([*candles.columns, *added_columns, *df.columns])
        ]
    ).drop(BLOCK_COL)


def with_window_indicators(
    df: DataFrame,
    window_spec: str,
    indicators: Sequence[Windowed],
    arrow_pass: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Add bounded-window indicators with a single sort. ``window_spec`` holds the PARTITION BY and ORDER BY clauses.

    Spark recomputes a sliding frame's aggregate for every row. So if the blocks already require an ``arrow_pass``, it
    runs here with a ``prepare`` callback that computes each batch's rolling statistics with vectorized operations.
    """
    measure_aliases: dict[str | RollingStatistic, str] = {}
    output_columns = {}
    for indicator in indicators:
        aliases = {
            name: measure_aliases.setdefault(sql, f"_measure_{len(measure_aliases)}")
            for name, sql in indicator.measures.items()
        }
        output_columns |= {
            name: finite_or_null(formula.format(**aliases))
            for name, formula in indicator.columns.items()
        }
    deferred_stats = {
        name: expr
        for expr, name in measure_aliases.items()
        if arrow_pass and isinstance(expr, RollingStatistic)
    }
    measure_exprs = {
        name: expr.input if name in deferred_stats else expr.format(series=window_spec)
        for expr, name in measure_aliases.items()
    }

    def compute_deferred_stats(table: pa.Table) -> pa.Table:
        row_number = table["_row"].to_numpy()
        for name, stat in deferred_stats.items():
            values = compute_rolling_statistic(
                stat.statistic, to_floats(table[name]), stat.length
            )
            values[row_number < stat.length] = np.nan
            table = table.set_column(
                table.column_names.index(name), name, pa.array(values)
            )
        return table.filter(table[IS_OVERLAP_COL].is_null())

    df = df.selectExpr(
        "*",
        *[
            f"{sql.format(series=window_spec)} AS {name}"
            for name, sql in HELPER_COLUMNS.items()
        ],
    )
    df = df.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in measure_exprs.items()]
    )
    if arrow_pass:
        df = arrow_pass(df, prepare=compute_deferred_stats)
    return df.withColumns(output_columns).drop(*HELPER_COLUMNS, *measure_exprs)


def compute_batch_features(
    candles: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    averages: bool = True,
    source: DataFrame | None = None,
) -> DataFrame:
    """Build the processed table of raw values, batch indicators and forward targets, dropping rows with any null.

    Set ``averages`` to False if they are unused, since Spark can't prune them itself. They are non-null wherever the
    close is, so omitting them doesn't change which rows are dropped. ``source`` is passed to ``with_indicators``.
    """
    indicators = BATCH.indicators if averages else BATCH.windowed
    df = with_indicators(
        candles.select(*RAW_FIELDS),
        *indicators,
        forward_targets(horizon),
        source=source,
    )
    available_columns = set(df.columns)
    return df.select(
        *[name for name in processed_fields(horizon) if name in available_columns]
    ).dropna()


def compute_profile_features(candles: DataFrame, profile: Profile) -> DataFrame:
    """Compute a profile's features for every candle, without lookahead. Indicators are null during warm-up."""
    df = with_indicators(
        candles.select(*CANDLE_KEY, *profile.inputs), *profile.indicators
    )
    return df.select(*CANDLE_KEY, *profile.features)


def compute_paired_features(
    candles: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Build the processed table plus the serving indicators as ``serving_<name>`` columns, in a single pass."""
    serving_indicators = [
        indicator.prefixed(SERVING_PREFIX) for indicator in SERVING.indicators
    ]
    df = with_indicators(
        candles.select(*RAW_FIELDS),
        *BATCH.indicators,
        forward_targets(horizon),
        *serving_indicators,
    )
    return df.dropna(subset=list(processed_fields(horizon)))


def summarize_profile_skew(paired_df: DataFrame) -> DataFrame:
    """Compute the mean and max absolute difference between the two profiles, per series and diverging indicator."""
    abs_diffs_sql = ", ".join(
        f"'{name}', abs({name} - {SERVING_PREFIX}{name})"
        for name in _DIVERGING_INDICATORS
    )
    return (
        paired_df.selectExpr(
            *SERIES_KEY,
            f"stack({len(_DIVERGING_INDICATORS)}, {abs_diffs_sql}) AS (feature, distance)",
        )
        .groupBy(*SERIES_KEY, "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("distance").alias("mean_abs_diff"),
            F.max("distance").alias("max_abs_diff"),
        )
    )
