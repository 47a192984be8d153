"""Indicators over a bounded window of candles, defined as SQL window expressions.

Windows are row-based rather than time-based, so they span gaps in a series. A window of n rows is null unless all n
inputs are present. Each indicator declares its lookback and lookahead, which lets a long series be computed in
overlapping blocks.
"""

from dataclasses import dataclass, field, replace

from wickline.schemas import forward_columns
from wickline.settings import DEFAULT_HORIZON

# Columns available to every formula besides ``close``. ``{series}`` is a placeholder for the window's partitioning and order.
HELPER_COLUMNS = {
    "_previous": "lag(close) OVER ({series})",
    "_row": "row_number() OVER ({series})",
}
# Avoids division by zero in the relative strength when a window has no losses.
_RSI_EPSILON = 1e-9

_RETURN = "try_divide(close, _previous) - 1"
_LOG_RETURN = "ln(try_divide(close, _previous))"


@dataclass(frozen=True)
class RollingStatistic:
    """The ``mean`` or sample standard ``deviation`` of the SQL expression ``value`` over the last ``length`` rows."""

    statistic: str
    value: str
    length: int

    @property
    def input(self) -> str:
        """SQL for ``value`` with null replaced by NaN. Propagating NaN costs half as much as also counting a frame's values."""
        return f"coalesce({self.value}, double('NaN'))"

    def format(self, series: str) -> str:
        """Build the SQL window expression, using ``series`` as the partitioning and order clause."""
        over_frame = f"({self.input}) OVER ({series} ROWS {self.length - 1} PRECEDING)"
        sql_by_statistic = {
            "mean": f"sum{over_frame} / {self.length}",
            "deviation": f"stddev_samp{over_frame}",
        }
        return f"IF(_row >= {self.length}, {sql_by_statistic[self.statistic]}, NULL)"


@dataclass(frozen=True)
class Windowed:
    """An indicator defined by window aggregates (``measures``) and formulas (``columns``) that reference them as ``{name}``.

    Each distinct measure is evaluated once, even if several formulas use it. Non-finite results become null.
    """

    columns: dict[str, str]
    measures: dict[str, str | RollingStatistic] = field(default_factory=dict)
    behind: int = 0
    ahead: int = 0

    def prefixed(self, prefix: str) -> "Windowed":
        """Return a copy with prefixed output column names, so two variants can be computed together."""
        return replace(
            self,
            columns={prefix + name: formula for name, formula in self.columns.items()},
        )


def returns(subtract_logs: bool = False) -> Windowed:
    """Define ``return`` and ``log_return`` since the previous candle. ``subtract_logs`` requires both closes to be positive."""
    log_return = "ln(close) - ln(_previous)" if subtract_logs else _LOG_RETURN
    return Windowed({"return": _RETURN, "log_return": log_return}, behind=1)


def volatility(length: int = 14, of_log_returns: bool = True) -> Windowed:
    """Define ``volatility`` as the sample standard deviation of the last ``length`` returns, not annualized."""
    stddev = RollingStatistic(
        "deviation", _LOG_RETURN if of_log_returns else _RETURN, length
    )
    return Windowed({"volatility": "{deviation}"}, {"deviation": stddev}, behind=length)


def sma(length: int = 14) -> Windowed:
    """Define ``sma_<length>`` as the simple moving average of the last ``length`` closes."""
    return Windowed(
        {f"sma_{length}": "{mean}"},
        {"mean": RollingStatistic("mean", "close", length)},
        behind=length - 1,
    )


def rsi(length: int = 14, missing_is_flat: bool = True) -> Windowed:
    """Define ``rsi`` from simple average gains and losses. A null change is zero if ``missing_is_flat``, else the RSI is null."""
    change = (
        "coalesce(close - _previous, 0)" if missing_is_flat else "(close - _previous)"
    )
    measures = {
        "gain": RollingStatistic("mean", f"IF({change} < 0, 0, {change})", length),
        "loss": RollingStatistic("mean", f"IF({change} > 0, 0, -{change})", length),
    }
    return Windowed(
        {"rsi": f"100 - 100 / (1 + {{gain}} / ({{loss}} + {_RSI_EPSILON}))"},
        measures,
        behind=length,
    )


def bollinger(
    length: int = 20, num_stddevs: float = 2.0, relative_width: bool = True
) -> Windowed:
    """Define ``bb_upper``, ``bb_lower`` and ``bb_width``. The width is a fraction of the mean or in price units."""
    measures = {
        "mean": RollingStatistic("mean", "close", length),
        "deviation": RollingStatistic("deviation", "close", length),
    }
    band_offset = f"({num_stddevs}D * {{deviation}})"
    width = (
        f"try_divide(2 * {band_offset}, {{mean}})"
        if relative_width
        else f"2 * {band_offset}"
    )
    columns = {
        "bb_upper": f"{{mean}} + {band_offset}",
        "bb_lower": f"{{mean}} - {band_offset}",
        "bb_width": width,
    }
    return Windowed(columns, measures, behind=length - 1)


def forward_targets(horizon: int = DEFAULT_HORIZON) -> Windowed:
    """Define columns for the close ``horizon`` candles ahead and the corresponding forward return."""
    columns = dict(
        zip(forward_columns(horizon), ("{target}", forward_return("{target}")))
    )
    return Windowed(
        columns, {"target": f"lead(close, {horizon}) OVER ({{series}})"}, ahead=horizon
    )


def forward_return(target: str) -> str:
    """Build SQL for the return from ``close`` to ``target``. Avoids ``target / close - 1``, which rounds 100 to 103 above 3%."""
    return f"try_divide({target} - close, close)"
