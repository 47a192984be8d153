"""Tests that exponential moving averages do not depend on how a series is split into blocks."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wickline.kernels.arrow import iter_complete_groups
from wickline.kernels.averages import Average, Ema, Macd

CLOSES = st.lists(
    st.one_of(st.floats(1e-4, 1e4), st.sampled_from([math.nan, 0.0])),
    min_size=1,
    max_size=80,
)


def compute_blockwise(
    average: Average, closes: np.ndarray, split_points: list[int]
) -> np.ndarray:
    """Compute the average block by block, deriving each initial state only from earlier blocks' summaries."""
    state, block_results = average.start, []
    for block in np.split(closes, sorted(split_points)):
        block_results.append(average.run(block, state)[0])
        state = average.skip(state, average.summarize(block))
    return np.concatenate(block_results, axis=1)


def pandas_ema(values, span: int, adjusted: bool) -> pd.Series:
    return pd.Series(values).ewm(span=span, adjust=adjusted).mean()


@pytest.mark.parametrize(
    ("average", "closes", "expected"),
    [
        (Ema(3), [10, 12, 11, 15, 14], [10, 11, 11, 13, 13.5]),
        (
            Ema(3, adjusted=True),
            [10, 12, 11, 15, 14],
            [10, 34 / 3, 78 / 7, 66 / 5, 422 / 31],
        ),
        (Ema(7), [10, None, 20], [10, 10, 170 / 13]),
        (Ema(7, adjusted=True), [10, None, 20], [10, 10, 16.4]),
        (Ema(1), [None, 3, None, 5], [math.nan, 3, 3, 5]),
    ],
)
def test_ema_matches_hand_computed_values(average, closes, expected):
    np.testing.assert_allclose(
        compute_blockwise(average, np.array(closes, float), [])[0], expected
    )


@settings(deadline=None, database=None)
@given(
    CLOSES,
    st.lists(st.integers(0, 80), max_size=8),
    st.sampled_from([9, 14, 50]),
    st.booleans(),
)
def test_blockwise_ema_matches_pandas_for_any_split(
    closes, split_points, span, adjusted
):
    (values,) = compute_blockwise(Ema(span, adjusted), np.array(closes), split_points)
    np.testing.assert_allclose(values, pandas_ema(closes, span, adjusted), rtol=1e-10)


@pytest.mark.parametrize("adjusted", [False, True])
@pytest.mark.parametrize(
    "cuts", [[], [1, 2, 3], [500, 1400, 1401, 5000], [420, 2600, 24_000, 25_100]]
)
def test_macd_matches_pandas_across_long_blocks_and_nan_gaps(adjusted, cuts):
    closes = 100 * np.exp(np.random.default_rng(0).normal(0, 0.01, 27_000).cumsum())
    closes[:5] = closes[::13] = closes[2000:25_000] = np.nan
    macd_line = pandas_ema(closes, 12, adjusted) - pandas_ema(closes, 26, adjusted)
    signal_line = pandas_ema(macd_line, 9, adjusted)
    expected = [macd_line, signal_line, macd_line - signal_line]
    np.testing.assert_allclose(
        compute_blockwise(Macd(adjusted=adjusted), closes, cuts), expected, atol=1e-11
    )


@pytest.mark.parametrize("adjusted", [False, True])
def test_constant_series_has_exact_ema_and_zero_macd(adjusted):
    closes = np.full(900, 0.1)
    assert (compute_blockwise(Ema(50, adjusted), closes, [7, 600]) == 0.1).all()
    assert (compute_blockwise(Macd(adjusted=adjusted), closes, [7, 600]) == 0).all()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_groups_are_complete_for_any_batch_size(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        rows["key"][span].to_pylist()
        for rows, spans in iter_complete_groups(batches, ["key"])
        for span in spans
    ]
    assert sum(groups, []) == sorted(keys)
    assert all(len(set(group)) == 1 for group in groups)
    assert all(first[0] < second[0] for first, second in pairwise(groups))
