"""Replay a stored table as a stream, to backfill a streaming job or test it on historical data."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.sources.files import exists, ensure_dir, move

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class TableReplay:
    """Replays a table in batches ordered by ``arrival_col``: one before each of ``split_times``, then the remainder."""

    def __init__(
        self,
        df: DataFrame,
        arrival_col: str,
        split_times: Sequence[datetime],
        path: str,
    ) -> None:
        self._spark = df.sparkSession
        self._folder = path
        self._schema = df.schema
        self._deliveries = len(split_times) + 1
        batch_index = F.size(
            F.filter(
                F.lit(list(split_times)).cast("array<timestamp>"),
                lambda ts: ts <= F.col(arrival_col),
            )
        )
        df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            f"{path}/waiting"
        )
        ensure_dir(self._spark, f"{path}/arrived")

    def stream(self) -> DataFrame:
        """Return the replayed rows as a streaming DataFrame."""
        return self._spark.readStream.schema(self._schema).parquet(
            f"{self._folder}/arrived", recursiveFileLookup=True
        )

    def arrived(self) -> DataFrame:
        """Return the rows replayed so far as a batch DataFrame."""
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder}/arrived", recursiveFileLookup=True
        )

    def __len__(self) -> int:
        return self._deliveries

    def __iter__(self) -> Iterator[int]:
        """Publish each batch and yield its index. Callers should let their stream catch up between iterations."""
        for batch_index in range(len(self)):
            if exists(
                self._spark,
                pending_path := f"{self._folder}/waiting/delivery={batch_index}",
            ):
                move(self._spark, pending_path, f"{self._folder}/arrived/{batch_index}")
            yield batch_index


def compute_even_split_times(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[datetime]:
    """Return the timestamps that split the arrival time range into equal intervals, or ``[]`` if ``df`` is empty."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(arrival_col)), F.unix_micros(F.max(arrival_col))
    ).first()
    if min_micros is None:
        return []
    return [
        _EPOCH
        + timedelta(
            microseconds=min_micros + (max_micros - min_micros) * i // n_batches
        )
        for i in range(1, n_batches)
    ]
