"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import bounded_slices
from wickline.session import new_scratch_dir
from wickline.settings import SizeLimit

# Maximum row count for broadcasting a lookup table, assuming a few short values per row.
MAX_BROADCAST_LOOKUP_ROWS = SizeLimit("spark.wickline.llm.lookupRows", 500_000)
# Bytes of text that NumPy processes at a time. Working memory is roughly 30 times this.
SLICE_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
ROW_BYTES = 256


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating lineage while still allowing column pruning."""
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the broadcast row limit.

    ``max_rows`` is a known upper bound on the row count. Without it, the rows are counted.
    """
    n_rows = df.count() if max_rows is None else max_rows
    return (
        F.broadcast(df)
        if n_rows <= MAX_BROADCAST_LOOKUP_ROWS.of(df.sparkSession)
        else df
    )


def prepare_lookup(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Prepare the lookup side of a potentially skewed join. ``max_rows`` is a known upper bound on its row count.

    A small lookup is broadcast. A large one is checkpointed so that it becomes a plain scan, because adaptive query
    execution cannot split a skewed partition when the join sits directly on top of an aggregation.
    """
    if max_rows is not None and max_rows <= MAX_BROADCAST_LOOKUP_ROWS.of(
        df.sparkSession
    ):
        return F.broadcast(df)
    return broadcast_if_small(checkpoint_to_storage(df))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of bounded size. Individual texts are never split."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def map_text_slices(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to size-bounded slices of ``text`` in an Arrow UDF. Other columns stay in the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in text_slices(texts, max_bytes):
                yield func(texts[text_slice])
                # Arrow otherwise retains freed memory, even while the worker is idle in the executor's pool.
                pa.default_memory_pool().release_unused()

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(process_batches, result_type)(text.cast("string"))


def pack_passthrough_columns(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a ``carried`` struct to avoid clashes with temporary columns."""
    passthrough_cols = df.drop(*excluded_cols).columns
    return F.struct(
        *[F.col("`" + name.replace("`", "``") + "`") for name in passthrough_cols]
    ).alias("carried")
