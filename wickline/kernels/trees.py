"""Vectorized traversal of stored decision trees for a batch of rows."""

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.kernels.arrow import to_floats
from wickline.kernels.indexing import take_unchecked
from wickline.schemas import SCORE_COLUMNS

# Number of (row, tree) pairs traversed at once.
_TRAVERSAL_BATCH_SIZE = 16_384
# Number of steps before finished traversals are filtered out. Filtering costs about as much as one step.
_STEPS_PER_PASS = 3
# Binary layout of a node. A leaf has feature -1 and stores its scores in ``values``. A split stores its threshold in
# ``values[0]``, and its right child immediately follows its left child.
_PACKED_NODE_DTYPE = np.dtype(
    [
        ("feature_pos", "<i4"),
        ("left_child", "<i4"),
        ("values", "<f8", len(SCORE_COLUMNS)),
    ]
)


def pack_trees(nodes: pa.ListArray) -> pa.BinaryArray:
    """Serialize the fields needed to traverse each newly fitted tree.

    Spark transfers the resulting bytes without per-node conversion.
    """
    flat_nodes = nodes.flatten()
    records = np.empty(len(flat_nodes), _PACKED_NODE_DTYPE)
    for name in ("feature_pos", "left_child"):
        records[name] = flat_nodes.field(name).fill_null(-1)
    for slot, (name, split_value) in enumerate(
        zip_longest(SCORE_COLUMNS, [flat_nodes.field("threshold")], fillvalue=0.0)
    ):
        records["values"][:, slot] = pc.coalesce(flat_nodes.field(name), split_value)
    offsets = pa.array(
        np.append(0, nodes.value_lengths().to_numpy().cumsum())
        * _PACKED_NODE_DTYPE.itemsize,
        pa.int32(),
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(nodes),
        [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())],
    )


def _extract_node_fields(nodes: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the size of each tree and the fields of all nodes, from either node lists or packed trees.

    A leaf's ``feature_pos`` is NaN.
    """
    if pa.types.is_nested(nodes.type):
        flat_nodes = nodes.flatten()
        fields = {
            field.name: to_floats(values)
            for field, values in zip(flat_nodes.type, flat_nodes.flatten())
        }
        return nodes.value_lengths().fill_null(0).to_numpy(), fields
    records = np.frombuffer(b"".join(nodes.to_pylist()), _PACKED_NODE_DTYPE)
    feature_pos, left_child, values = (
        records[name] for name in _PACKED_NODE_DTYPE.names
    )
    fields = {
        "feature_pos": np.where(feature_pos < 0, np.nan, feature_pos),
        "threshold": values[:, 0],
    }
    fields |= {"left_child": left_child, "right_child": left_child + 1} | dict(
        zip(SCORE_COLUMNS, values.T)
    )
    return pc.binary_length(nodes).to_numpy() // _PACKED_NODE_DTYPE.itemsize, fields


class TreeEnsemble:
    """The trees of one model, concatenated into flat arrays from their ``nodes`` lists or ``pack_trees`` output.

    Stored trees may be malformed. A traversal that leaves its tree or enters a cycle ends at a sentinel leaf that
    scores 0, and a split on a null or out-of-range feature takes the left branch.
    """

    def __init__(self, nodes: pa.ListArray | pa.BinaryArray) -> None:
        sizes, fields = _extract_node_fields(nodes)
        tree_offsets = np.cumsum(sizes) - sizes
        self._nowhere = int(sizes.sum())
        self._longest_walk = sizes.max(initial=0)
        self._roots = np.where(sizes > 0, tree_offsets, self._nowhere)

        children = np.column_stack([fields["left_child"], fields["right_child"]])
        in_bounds = (children >= 0) & (children < np.repeat(sizes, sizes)[:, None])
        children = np.where(
            in_bounds, children + np.repeat(tree_offsets, sizes)[:, None], self._nowhere
        )
        self._inner = np.append(~np.isnan(fields["feature_pos"]), False)
        # A leaf is its own child, so further steps are no-ops for traversals that have already finished.
        self._children = np.arange(len(self._inner)).repeat(2)
        np.copyto(
            self._children[:-2],
            children.astype(np.intp).ravel(),
            where=self._inner[:-1].repeat(2),
        )
        self._position = np.append(
            np.nan_to_num(fields["feature_pos"]).astype(np.intp), 0
        )
        self._threshold = np.append(fields["threshold"], np.nan)
        scores = np.column_stack(
            [np.append(fields[name], 0.0) for name in SCORE_COLUMNS]
        )
        self._scores = np.where(np.isnan(scores), 0.0, scores)

    def class_scores(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf scores for each row of ``features`` and each class, summed in tree order."""
        return np.concatenate(
            [scores.sum(axis=0) for _, scores in self.leaf_scores(features)]
        )

    def leaf_scores(self, features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield consecutive row slices, each with its leaf scores indexed by tree, row and class."""
        n_features = features.shape[1]
        feature_pos = np.where(
            (self._position >= 0) & (self._position < n_features),
            self._position,
            n_features,
        )
        padded = np.column_stack([features, np.full(len(features), np.nan)])
        batch_size = max(1, _TRAVERSAL_BATCH_SIZE // len(self._roots))
        for start in range(0, len(features), batch_size):
            rows = slice(start, start + batch_size)
            yield rows, take_unchecked(
                self._scores, self._leaves(padded[rows], feature_pos), axis=0
            )

    def _leaves(self, features: np.ndarray, feature_pos: np.ndarray) -> np.ndarray:
        leaf_ids = np.repeat(self._roots, len(features))
        row_offsets = np.tile(
            np.arange(len(features)) * features.shape[1], len(self._roots)
        )
        flat_features = features.ravel()
        active = np.arange(len(leaf_ids))
        node_ids = leaf_ids
        for depth in range(0, self._longest_walk, _STEPS_PER_PASS):
            for _ in range(min(_STEPS_PER_PASS, self._longest_walk - depth)):
                indices = take_unchecked(feature_pos, node_ids)
                indices += row_offsets
                goes_right = take_unchecked(flat_features, indices) > take_unchecked(
                    self._threshold, node_ids
                )
                node_ids = take_unchecked(
                    self._children, node_ids + node_ids + goes_right
                )
            leaf_ids[active] = node_ids
            (unfinished,) = take_unchecked(self._inner, node_ids).nonzero()
            active = take_unchecked(active, unfinished)
            node_ids = take_unchecked(node_ids, unfinished)
            row_offsets = take_unchecked(row_offsets, unfinished)
            if not len(active):
                break
        leaf_ids[active] = self._nowhere
        return leaf_ids.reshape(len(self._roots), len(features))
