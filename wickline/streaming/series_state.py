"""Stateful indicator computation over streams of candles that may arrive out of order and in multiple versions.

Each micro-batch runs the same block plan as a batch job over its new candles and each series' stored *tail*, resuming
the exponential moving averages from the state saved with the tail. A hot series is therefore distributed across tasks,
and only its tail is collected into a single row. The tail holds the candles that can still change (those within the
allowed lateness) plus the few preceding candles that the windows need.

Output does not wait for a watermark. A row is emitted when its candle arrives and re-emitted if a late or corrected
candle changes it; the sink keeps the latest version. If files are read so far out of arrival order that a candle
precedes the tail, its series is recomputed from history, so the result is independent of processing order.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.indicators import Windowed
from wickline.functions.numbers import finite_or_null
from wickline.functions.timeframes import MICROS_PER_SECOND, MICROS_PER_MILLISECOND
from wickline.operators.averages import STATES_COL
from wickline.operators.blocks import join_lookup
from wickline.operators.indicators import Indicator, with_indicators
from wickline.operators.selection import get_latest_records
from wickline.schemas import (
    CANDLE_KEY,
    SERIES_KEY,
    SERIES_FIELDS,
    Fields,
    struct_array_type,
    fields_of_type,
)
from wickline.session import materialize

# Maximum accepted arrival delay, measured from a trade's event time or a candle's close time.
ALLOWED_LATENESS_MICROS = 3_600 * MICROS_PER_SECOND


@dataclass(frozen=True)
class IndicatorSpec:
    """A stream's pass-through input columns and its indicators, which are either backward- or forward-looking."""

    inputs: tuple[str, ...]
    indicators: tuple[Indicator, ...]

    @property
    def outputs(self) -> tuple[str, ...]:
        return (
            *self.inputs,
            *(name for indicator in self.indicators for name in indicator.columns),
        )

    @property
    def reach(self) -> int:
        return max(
            max(indicator.behind, indicator.ahead)
            for indicator in self.indicators
            if isinstance(indicator, Windowed)
        )

    @property
    def looks_ahead(self) -> bool:
        return any(
            indicator.ahead
            for indicator in self.indicators
            if isinstance(indicator, Windowed)
        )

    @property
    def tail_fields(self) -> Fields:
        return {"open_time": "timestamp", "version": "bigint"} | fields_of_type(
            self.inputs, "double"
        )

    @property
    def state_fields(self) -> Fields:
        """Schema of the per-series state.

        Updates after ``settled_through`` can be computed from the tail alone. ``complete_since`` is the open time of
        the first row with no null outputs.
        """
        timestamp_fields = fields_of_type(
            ("settled_through", "complete_since"), "timestamp"
        )
        return (
            SERIES_FIELDS
            | timestamp_fields
            | {"tail": struct_array_type(self.tail_fields), STATES_COL: "binary"}
        )


@dataclass(frozen=True)
class Advance:
    """The output rows and state updates produced by one micro-batch."""

    step: IndicatorSpec
    # All tail and batch candles with their indicators, joined to the state timestamps of their series.
    computed: DataFrame

    @classmethod
    def of(
        cls,
        spec: IndicatorSpec,
        batch_df: DataFrame,
        states_df: DataFrame,
        load_history: Callable[[], DataFrame],
    ) -> "Advance":
        """Apply a batch of candles with ``close_time``, ``version`` and ``arrived_at`` to the state in ``states_df``.

        ``load_history`` returns the candles of earlier batches and is only called if a series needs more than its tail.
        """
        series_df = materialize(_get_affected_series(batch_df, states_df))
        n_series, needs_recompute = series_df.agg(
            F.count("*"), F.bool_or("afresh")
        ).first()
        if needs_recompute:
            history_df = join_lookup(
                load_history(),
                series_df.filter("afresh").select(*SERIES_KEY),
                SERIES_KEY,
                "left_semi",
                n_series,
            )
            batch_df = batch_df.unionByName(history_df, allowMissingColumns=True)

        incoming_df = batch_df.select(
            *CANDLE_KEY,
            "version",
            *[finite_or_null(name).alias(name) for name in spec.inputs],
        )
        candles_df = get_latest_records(
            incoming_df.unionByName(series_df.select(*SERIES_KEY, F.inline("tail"))),
            CANDLE_KEY,
            ["version"],
        )
        lead_time_sql = f"lead(unix_micros(open_time), {spec.reach}) OVER ({{series}})"
        lead_time_indicator = Windowed(
            {"reached_time": "{at_reach}"},
            {"at_reach": lead_time_sql},
            ahead=spec.reach,
        )
        indicators_df = with_indicators(
            candles_df, *spec.indicators, lead_time_indicator, resume_from=series_df
        )
        indicators_df = materialize(
            indicators_df.withColumn("reached_time", F.timestamp_micros("reached_time"))
        )
        timestamps_df = series_df.select(
            *SERIES_KEY,
            "settled_through",
            "complete_since",
            "changed_since",
            "final_before",
        )
        return cls(
            spec,
            join_lookup(indicators_df, timestamps_df, SERIES_KEY, lookup_rows=n_series),
        )

    def results(self) -> DataFrame:
        """Return the output columns for every candle that is new or may have changed."""
        window_end_col = "reached_time" if self.step.looks_ahead else "open_time"
        return self.computed.filter(f"{window_end_col} >= changed_since").select(
            *CANDLE_KEY, *self.step.outputs
        )

    def states(self) -> DataFrame:
        """Return the next state of each series in the batch.

        A candle is evicted from the tail once the candle ``reach`` rows after it is final.
        """
        is_complete_sql = " AND ".join(
            f"`{name}` IS NOT NULL" for name in self.step.outputs
        )
        ema_state_sql = (
            f"min_by({STATES_COL}, open_time) FILTER (WHERE stays)"
            if STATES_COL in self.computed.columns
            else "NULL"
        )
        aggregates = {
            "settled_through": "greatest(max(settled_through), max(reached_time) FILTER (WHERE NOT stays))",
            "complete_since": f"least(min(complete_since), min(open_time) FILTER (WHERE {is_complete_sql}))",
            "tail": f"collect_list(struct({', '.join(self.step.tail_fields)})) FILTER (WHERE stays)",
            STATES_COL: f"binary({ema_state_sql})",
        }
        flagged_df = self.computed.withColumn(
            "stays", F.expr("(reached_time < final_before) IS NOT TRUE")
        )
        return flagged_df.groupBy(*SERIES_KEY).agg(
            *[F.expr(sql).alias(name) for name, sql in aggregates.items()]
        )


def _get_affected_series(batch_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return each series in the batch with its state, earliest changed time and the cutoff for final candles."""
    max_duration_sql = "max(unix_micros(close_time) - unix_micros(open_time))"
    final_before_sql = f"unix_micros(max(arrived_at)) - greatest({max_duration_sql}, 0) - {MICROS_PER_MILLISECOND + ALLOWED_LATENESS_MICROS}"
    batch_bounds_df = batch_df.groupBy(*SERIES_KEY).agg(
        F.min("open_time").alias("changed_since"),
        F.expr(f"timestamp_micros({final_before_sql}) AS final_before"),
    )
    series_df = batch_bounds_df.join(
        states_df.hint("merge"), list(SERIES_KEY), "left"
    ).withColumns(
        {
            "afresh": F.expr("(changed_since <= settled_through) IS TRUE"),
            "complete_since": F.expr(
                "IF(complete_since <= settled_through, complete_since, NULL)"
            ),
        }
    )
    state_cols = "settled_through", "complete_since", "tail", STATES_COL
    return series_df.withColumns(
        {name: F.when(~F.col("afresh"), F.col(name)) for name in state_cols}
    )
