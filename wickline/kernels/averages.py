"""Exponential moving averages over one block of a series, resumed from the state left by the preceding blocks.

An exponential moving average depends on the full history of a series and has no Spark window function. Each average
implements three methods, which together allow the blocks of a series to be processed independently:

* ``summarize`` reduces a block to a small summary that is independent of earlier blocks;
* ``skip`` advances a state past a block using only that summary;
* ``run`` computes a block's values from its initial state.

``states`` returns the state before each row of a block, from which a stream can later resume.

A missing close is NaN. The previous average is carried forward while the weight of older closes continues to decay.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

State = Sequence[float]


def solve_linear_recurrence(factor: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Solve ``y[t] = factor[t] * y[t - 1] + term[t]`` from an initial value of 0, using a stride-doubling scan."""
    factor, total = factor.copy(), term.copy()
    stride = 1
    while stride < len(total):
        total[stride:] += factor[stride:] * total[:-stride]
        factor[stride:] = factor[stride:] * factor[:-stride]
        stride *= 2
    return total


@dataclass(frozen=True)
class Ema:
    """Exponential moving average, output as ``ema_<span>``.

    The state is the average and its weight, where a new close has weight 1. The adjusted variant accumulates the
    weights of the observed closes. The recursive variant resets the weight after every close to that of an infinite
    history.
    """

    span: int
    adjusted: bool = False
    prefix: str = ""

    start = (math.nan, 0.0)
    summary_size = 6

    @property
    def columns(self) -> tuple[str, ...]:
        return (f"{self.prefix}ema_{self.span}",)

    @property
    def decay(self) -> float:
        return 1 - 2 / (self.span + 1)

    def prefixed(self, prefix: str) -> "Ema":
        return replace(self, prefix=prefix)

    def run(self, closes: np.ndarray, state: State) -> tuple[list[np.ndarray], State]:
        average, weight = state
        is_valid = ~np.isnan(closes)
        if not is_valid.any():
            return [np.full(len(closes), average)], (
                average,
                weight * self.decay ** len(closes),
            )
        valid_rows = np.flatnonzero(is_valid)
        retention, weight = self._kept_shares(valid_rows, weight)
        averages = self._blend(closes[valid_rows], retention, average)
        forward_filled = np.concatenate(([average], averages))[np.cumsum(is_valid)]
        return [forward_filled], (
            averages[-1],
            weight * self.decay ** (len(closes) - 1 - valid_rows[-1]),
        )

    def states(self, closes: np.ndarray, state: State) -> np.ndarray:
        average, weight = state
        is_valid = ~np.isnan(closes)
        decays = np.full(len(closes), self.decay)
        increments = is_valid.astype(float)
        if not self.adjusted:
            decays = decays * ~is_valid
            increments = increments / (1 - self.decay)
        weights = solve_linear_recurrence(
            np.append(0.0, decays), np.append(weight, increments)
        )
        return np.column_stack(
            [np.append(average, self.run(closes, state)[0]), weights]
        )[:-1]

    def summarize(self, closes: np.ndarray) -> list[float]:
        """Return the block's standalone result and the coefficients needed to merge it with a prior average."""
        valid_rows = np.flatnonzero(~np.isnan(closes))
        if not len(valid_rows):
            return [math.nan] * (self.summary_size - 1) + [self.decay ** len(closes)]
        retention, block_weight = self._kept_shares(valid_rows, 0.0)
        block_average = self._blend(closes[valid_rows], retention, math.nan)[-1]
        # A prior average is weighted against the whole block if adjusted, and otherwise only against its first close.
        prior_decay = self.decay ** (1 + valid_rows[-1 if self.adjusted else 0])
        trailing_decay = self.decay ** (len(closes) - 1 - valid_rows[-1])
        return [
            block_average,
            block_weight,
            closes[valid_rows[0]],
            retention[1:].prod(),
            prior_decay,
            trailing_decay,
        ]

    def skip(self, state: State, summary: Sequence[float]) -> State:
        average, weight = state
        (
            block_average,
            block_weight,
            first_close,
            first_share,
            prior_decay,
            trailing_decay,
        ) = summary
        if math.isnan(block_average):
            return average, weight * trailing_decay
        if math.isnan(average):
            return block_average, block_weight * trailing_decay
        prior_weight = weight * prior_decay
        if self.adjusted:
            total_weight = prior_weight + block_weight
            return (
                block_average + prior_weight / total_weight * (average - block_average),
                total_weight * trailing_decay,
            )
        return (
            block_average
            + first_share * prior_weight / (prior_weight + 1) * (average - first_close),
            block_weight * trailing_decay,
        )

    def _kept_shares(
        self, valid_rows: np.ndarray, weight: float
    ) -> tuple[np.ndarray, float]:
        """Return the fraction of the previous average retained at each close, and the total weight after the last."""
        decays = self.decay ** np.diff(valid_rows, prepend=-1)
        if self.adjusted:
            decays[0] *= weight
            prior_weights = solve_linear_recurrence(decays, decays)
            return prior_weights / (prior_weights + 1), prior_weights[-1] + 1
        steady_state_weight = 1 / (1 - self.decay)
        prior_weights = decays * steady_state_weight
        prior_weights[0] = decays[0] * weight
        return prior_weights / (prior_weights + 1), steady_state_weight

    @staticmethod
    def _blend(closes: np.ndarray, retention: np.ndarray, average: float) -> np.ndarray:
        """Compute each average as an offset from its close, so a constant series is reproduced exactly."""
        deltas = np.diff(closes, prepend=closes[0] if math.isnan(average) else average)
        return closes - solve_linear_recurrence(retention, retention * deltas)


@dataclass(frozen=True)
class Macd:
    """Moving average convergence/divergence.

    Outputs ``macd`` (the fast EMA of the close minus the slow EMA), ``macd_signal`` (the EMA of ``macd``) and
    ``macd_hist`` (``macd`` minus ``macd_signal``).
    """

    fast: int = 12
    slow: int = 26
    signal: int = 9
    adjusted: bool = False
    prefix: str = ""

    start = Ema.start * 3

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(
            self.prefix + name for name in ("macd", "macd_signal", "macd_hist")
        )

    def prefixed(self, prefix: str) -> "Macd":
        return replace(self, prefix=prefix)

    def run(self, closes: np.ndarray, state: State) -> tuple[list[np.ndarray], State]:
        fast, slow, signal = self._averages()
        (fast_line,), fast_state = fast.run(closes, state[0:2])
        (slow_line,), slow_state = slow.run(closes, state[2:4])
        macd_line = fast_line - slow_line
        (signal_line,), signal_state = signal.run(macd_line, state[4:6])
        return [macd_line, signal_line, macd_line - signal_line], (
            *fast_state,
            *slow_state,
            *signal_state,
        )

    def states(self, closes: np.ndarray, state: State) -> np.ndarray:
        inputs = closes, closes, self.run(closes, state)[0][0]
        components = zip(self._averages(), inputs, (state[0:2], state[2:4], state[4:6]))
        return np.hstack(
            [ema.states(values, ema_state) for ema, values, ema_state in components]
        )

    def summarize(self, closes: np.ndarray) -> list[float]:
        """Return the fast and slow EMA summaries up to the block's tail, followed by the closes in the tail.

        The signal averages the MACD line, which depends on earlier blocks, so ``skip`` replays the tail. The line has
        no missing values after its first one, so everything before the tail has a weight below 2 ** -128 in the
        signal, far beyond double precision.
        """
        fast, slow, signal = self._averages()
        n_tail = math.ceil(-128 / math.log2(signal.decay)) if signal.decay else 1
        return [
            *fast.summarize(closes[:-n_tail]),
            *slow.summarize(closes[:-n_tail]),
            *closes[-n_tail:].tolist(),
        ]

    def skip(self, state: State, summary: Sequence[float]) -> State:
        fast, slow, _ = self._averages()
        fast_summary, slow_summary, tail = np.split(
            np.asarray(summary), [Ema.summary_size, 2 * Ema.summary_size]
        )
        return self.run(
            tail,
            (
                *fast.skip(state[0:2], fast_summary),
                *slow.skip(state[2:4], slow_summary),
                *state[4:6],
            ),
        )[1]

    def _averages(self) -> list[Ema]:
        return [
            Ema(span, self.adjusted) for span in (self.fast, self.slow, self.signal)
        ]


Average = Ema | Macd
