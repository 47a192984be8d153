"""Column conversions between Arrow, where a missing number is null, and NumPy, where it is NaN."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_floats(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a float64 array."""
    return column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix."""
    return to_floats(pc.list_flatten(column)).reshape(len(column), -1)


def from_floats(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow float64 array, replacing non-finite values with null."""
    return pa.array(values, pa.float64(), mask=~np.isfinite(values))


def append_columns(group: pa.Table, new_columns: Mapping[str, pa.Array]) -> pa.Table:
    """Append ``new_columns`` to ``group`` and cast time-zone-aware timestamps to UTC.

    Spark sends timestamps in the session time zone but only accepts them back in UTC.
    """
    columns = {**dict(zip(group.column_names, group.columns)), **new_columns}
    tz_columns = [
        name for name, column in columns.items() if getattr(column.type, "tz", None)
    ]
    return pa.table(
        columns
        | {name: columns[name].cast(pa.timestamp("us", "UTC")) for name in tz_columns}
    )


def keyed(
    group: pa.Table, keys: Sequence[str], columns: Mapping[str, pa.Array]
) -> pa.Table:
    """Build a table from ``columns``, with the grouping keys of ``group`` repeated on every row."""
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {**{key: pa.repeat(group[key][0], n_rows) for key in keys}, **columns}
    )


def find_group_slices(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> list[slice]:
    """Return a slice for each run of rows with equal ``keys``. Requires a non-empty table and non-null keys."""
    key_changed = np.zeros(len(table) - 1, bool)
    for key in keys:
        key_changed |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(table)]
        )
    ]


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Split a partition sorted by non-null ``keys`` into tables of complete groups, each with its group slices.

    Only one batch and one incomplete group are held in memory at a time. Unlike with a grouped UDF, small groups share
    a single Arrow transfer.
    """
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        *complete_groups, last_group = find_group_slices(table, keys)
        pending_batches = table[last_group].to_batches()
        if complete_groups:
            yield table[: last_group.start], complete_groups
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, [slice(0, len(table))]
