"""Array lookups for the inner loops of the tree kernels."""

import numpy as np


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Gather ``values`` at ``indices`` known to be in range. Wrap mode is much faster than NumPy's raise mode."""
    return values.take(indices, axis, mode="wrap")
