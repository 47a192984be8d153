"""Exponential moving averages over full histories, computed as a prefix scan across the blocks of each series.

1. Reduce each block to a summary, in parallel.
2. Scan each series' summaries (one small row per block) to get the initial state of each block.
3. Compute each block from its initial state, in parallel.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.kernels.arrow import (
    append_columns,
    from_floats,
    keyed,
    find_group_slices,
    to_floats,
    iter_complete_groups,
)
from wickline.kernels.averages import Average, State
from wickline.operators.blocks import BLOCK_COL, BLOCK_KEY, sort_within_blocks
from wickline.schemas import SERIES_KEY, SERIES_FIELDS, to_ddl, fields_of_type

# The column that holds the serialized states of a list of averages.
STATES_COL = "_states"

_BLOCK_FIELDS = SERIES_FIELDS | {BLOCK_COL: "bigint"}


def compute_initial_states(
    closes: DataFrame, averages: Sequence[Average], resume_from: DataFrame | None = None
) -> DataFrame:
    """Run steps 1 and 2 on the output of ``repartition_by_block``, returning one ``STATES_COL`` row per block.

    Single-block series with no state to resume from are omitted. ``resume_from`` holds each series' ``STATES_COL``
    value before its first row.
    """

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, blocks in iter_complete_groups(batches, BLOCK_KEY):
            values = to_floats(table["close"])
            summaries = [
                [average.summarize(values[block]) for average in averages]
                for block in blocks
            ]
            keys = table.select(BLOCK_KEY).take([block.start for block in blocks])
            yield from append_columns(
                keys, {"summaries": pa.array(summaries)}
            ).to_batches()

    def scan_summaries(series: pa.Table) -> pa.Table:
        series = series.sort_by(BLOCK_COL)
        states = [_deserialize_states(series[STATES_COL][0].as_py(), averages)]
        for block_summaries in series["summaries"][:-1]:
            steps = zip(averages, states[-1], block_summaries.as_py())
            states.append(
                [average.skip(state, summary) for average, state, summary in steps]
            )
        return keyed(
            series,
            SERIES_KEY,
            {
                BLOCK_COL: series[BLOCK_COL],
                STATES_COL: pa.array(map(_serialize_states, states)),
            },
        )

    summaries = sort_within_blocks(closes).mapInArrow(
        summarize_blocks, to_ddl(_BLOCK_FIELDS | {"summaries": "array<array<double>>"})
    )
    summaries = summaries.withColumn(
        "blocks", F.count("*").over(Window.partitionBy(*SERIES_KEY))
    )
    if resume_from is None:
        summaries = summaries.withColumn(STATES_COL, F.lit(None).cast("binary"))
    else:
        summaries = summaries.join(
            resume_from.select(*SERIES_KEY, STATES_COL).hint("merge"),
            list(SERIES_KEY),
            "left",
        )
    grouped = summaries.filter(f"blocks > 1 OR {STATES_COL} IS NOT NULL").groupBy(
        *SERIES_KEY
    )
    return grouped.applyInArrow(
        scan_summaries, to_ddl(_BLOCK_FIELDS | {STATES_COL: "binary"})
    )


def with_averages(
    blocks: DataFrame,
    averages: Sequence[Average],
    keep_states: bool = False,
    prepare: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Run step 3 on the output of ``repartition_by_block``, which includes the initial states as rows with a null time.

    ``keep_states`` adds ``STATES_COL`` with the states before each row. ``prepare`` preprocesses each table of complete
    blocks, and may change values and drop some of a block's rows.
    """

    def compute_averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, block_slices in iter_complete_groups(batches, BLOCK_KEY):
            if prepare:
                table = prepare(table)
                block_slices = find_group_slices(table, BLOCK_KEY)
            closes, serialized_states = to_floats(table["close"]), table[STATES_COL]
            outputs = {
                name: np.empty(len(table))
                for average in averages
                for name in average.columns
            }
            states = []
            for block in block_slices:
                initial_states = list(
                    zip(
                        averages,
                        _deserialize_states(
                            serialized_states[block.stop - 1].as_py(), averages
                        ),
                    )
                )
                for average, state in initial_states:
                    for name, values in zip(
                        average.columns, average.run(closes[block], state)[0]
                    ):
                        outputs[name][block] = values
                if keep_states:
                    states.append(
                        np.hstack(
                            [
                                average.states(closes[block], state)
                                for average, state in initial_states
                            ]
                        )
                    )
            columns = {name: from_floats(values) for name, values in outputs.items()}
            if keep_states:
                columns[STATES_COL] = pa.array(
                    map(np.ndarray.tobytes, np.vstack(states)), pa.binary()
                )
            yield from append_columns(
                table.drop_columns(STATES_COL), columns
            ).to_batches()

    fields = {name: sql_type for name, sql_type in blocks.dtypes if name != STATES_COL}
    fields |= fields_of_type(
        (name for average in averages for name in average.columns), "double"
    )
    fields |= {STATES_COL: "binary"} if keep_states else {}
    return (
        sort_within_blocks(blocks)
        .mapInArrow(compute_averages, to_ddl(fields))
        .filter("open_time IS NOT NULL")
    )


def _serialize_states(states: Sequence[State]) -> bytes:
    """Serialize states to bytes, because Spark is very slow to convert a mostly null array column to Arrow."""
    return np.concatenate(states).tobytes()


def _deserialize_states(data: bytes | None, averages: Sequence[Average]) -> list[State]:
    defaults = [average.start for average in averages]
    return (
        np.split(
            np.frombuffer(data), np.cumsum([len(state) for state in defaults])[:-1]
        )
        if data
        else defaults
    )
