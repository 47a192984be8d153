"""Rolling statistics over a trailing window of a column."""

import numpy as np


def compute_rolling_statistic(
    statistic: str, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the rolling ``mean`` or sample standard ``deviation`` (Welford 1962) over ``window_size`` values.

    The result is NaN if the window is incomplete or has a missing value. Each window is accumulated independently,
    oldest value first, so the result is bit-identical to that of the SQL window function.
    """
    padded = np.concatenate([np.full(window_size - 1, np.nan), values])
    lagged_values = [
        padded[offset : offset + len(values)] for offset in range(window_size)
    ]
    with np.errstate(all="ignore"):
        if statistic == "mean":
            return sum(lagged_values) / window_size
        mean, sum_of_squares = np.zeros((2, len(values)))
        for count, value in enumerate(lagged_values, 1):
            delta = value - mean
            mean_delta = delta / count
            mean += mean_delta
            sum_of_squares += delta * (delta - mean_delta)
        return np.sqrt(sum_of_squares / (window_size - 1))
