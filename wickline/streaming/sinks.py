"""Exactly-once streaming writes to keyed tables.

Each micro-batch uses its batch ID as the table revision, so a batch that Spark replays after a restart is a no-op.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.session import SHUFFLE_PARTITIONS, get_parallelism
from wickline.sources.keyed import KeyedTable

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def start_foreach_batch(
    df: DataFrame,
    table: KeyedTable,
    trigger: Trigger,
    write_batch: Callable[[DataFrame, int], None],
    *other_tables: KeyedTable,
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch not yet committed to ``table`` and all ``other_tables``.

    ``write_batch`` must upsert into these tables last, because their revisions mark the batch as complete.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not all(target.has_revision(batch_id) for target in (table, *other_tables)):
            write_batch(batch_df, batch_id)

    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(write_if_uncommitted)
        .trigger(**trigger)
    )
    with _tuned_shuffle_partitions(df.sparkSession):
        return writer.start(checkpointLocation=f"{table.path}/_checkpoint")


@contextmanager
def _tuned_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the shuffle partition count to the session's parallelism, unless it is already configured.

    A streaming query keeps the partition count it starts with.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, get_parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)


def start_upsert_stream(
    df: DataFrame, table: KeyedTable, trigger: Trigger
) -> StreamingQuery:
    """Start a query that upserts a stream of new and updated rows into ``table``."""
    return start_foreach_batch(df, table, trigger, table.upsert)


def await_all_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
