"""Viterbi decoding of label sequences with a constant penalty for switching labels."""

import numpy as np

# Number of positions processed sequentially in one lane. Each step is vectorized across all lanes.
_LANE_LENGTH = 128


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Viterbi path of each sequence as span offsets and span labels.

    ``scores`` holds an integer per position and label, and sequence ``i`` covers positions ``offsets[i]`` to
    ``offsets[i + 1]``. Ties prefer the current label, then the lowest label.
    """
    n_positions = len(scores)
    non_empty = np.flatnonzero(np.diff(offsets))
    if not len(non_empty):
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    is_first = np.zeros(n_positions, bool)
    is_first[offsets[non_empty]] = True
    relative_scores = _forward_pass(scores, is_first, penalty)

    # A span starts at the beginning of a sequence, or where switching from the best label scores higher than staying.
    candidate_starts = np.flatnonzero(
        is_first | (np.roll(relative_scores, 1, axis=1) < -penalty)
    )
    ends = offsets[non_empty + 1] - 1
    starts = []
    labels = []
    while len(ends):
        label = relative_scores[:, ends].argmax(axis=0)
        start = (
            candidate_starts[
                np.searchsorted(candidate_starts, label * n_positions + ends, "right")
                - 1
            ]
            % n_positions
        )
        starts.append(start)
        labels.append(label)
        ends = start[~is_first[start]] - 1
    starts = np.concatenate(starts)
    labels = np.concatenate(labels)
    order = np.argsort(starts)
    return np.append(starts[order], n_positions), labels[order]


def _forward_pass(scores: np.ndarray, is_first: np.ndarray, penalty: int) -> np.ndarray:
    """Return the best path score for each label and position, relative to the best score at that position.

    Positions are split into lanes, which first run from a zero state. A lane is recomputed whenever its initial state
    differs from the previous lane's final state. The penalty limits the influence of earlier positions, so this
    converges in a few iterations to exactly the result of a sequential pass.
    """
    n_positions, n_labels = scores.shape
    padding = -n_positions % _LANE_LENGTH
    lanes = np.ascontiguousarray(
        np.pad(scores, [(0, padding), (0, 0)])
        .reshape(-1, _LANE_LENGTH, n_labels)
        .transpose(1, 2, 0)
    )
    lower_bounds = (
        np.where(np.pad(is_first, (0, padding)), 0, -penalty)
        .astype(np.int32)
        .reshape(-1, _LANE_LENGTH)
        .T
    )
    relative_scores = np.empty(lanes.shape, np.int32)
    initial_states = np.zeros(lanes.shape[1:], np.int32)
    pending = np.arange(lanes.shape[2])
    while len(pending):
        state = initial_states[:, pending]
        steps = lanes.take(pending, axis=2).astype(np.int32)
        for step, lower_bound in zip(steps, lower_bounds[:, pending]):
            step += np.maximum(state, lower_bound)
            step -= step.max(axis=0)
            state = step
        relative_scores[:, :, pending] = steps
        pending = (
            np.flatnonzero(
                (relative_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
            )
            + 1
        )
        initial_states[:, pending] = relative_scores[-1][:, pending - 1]
    return relative_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
