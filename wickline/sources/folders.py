"""Write Hive-style partitioned tables that may have a very large number of partitions.

On a mounted file system, Hadoop without its native library spawns a process to set permissions on every directory and
file. That takes far longer than writing a short series, so tasks write new tables there with Arrow, in Spark's layout.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.kernels.arrow import find_group_slices
from wickline.sources.files import exists, is_mounted, ensure_dir, new_folder, touch

# Spark's directory name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the table partitions present in ``df``, committing only after the whole job succeeds.

    ``partition_cols`` must be escaped with ``escape_name``, and ``df`` must be sorted by them within each Spark partition.
    """
    spark = df.sparkSession
    writer = (
        df.write.format(file_format)
        .options(**(options or {}))
        .partitionBy(*partition_cols)
    )
    if exists(spark, path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
        return
    # A new table has nothing to overwrite, so commit it with a single rename instead of one per partition.
    with new_folder(spark, path) as staging_dir:
        if file_format in _WRITERS and is_mounted(spark, path):
            _write_with_arrow(
                df, ensure_dir(spark, staging_dir), list(partition_cols), file_format
            )
            touch(spark, f"{staging_dir}/_SUCCESS")
        else:
            writer.save(staging_dir)


def _write_with_arrow(
    df: DataFrame, uri: str, partition_cols: list[str], file_format: str
) -> None:
    """Write each file atomically and name it by Spark partition ID, so that task retries are idempotent."""
    suffix, write_file = _WRITERS[file_format]
    if file_format == "json":
        json_col = F.to_json(
            F.struct(*df.drop(*partition_cols).columns), {"ignoreNullFields": "true"}
        )
        df = df.select(*partition_cols, json_col.alias("document"))

    def get_partition_dir(batch: pa.RecordBatch) -> str:
        return "/".join(
            f"{name}={batch[name][0].as_py() or _HIVE_DEFAULT_PARTITION}"
            for name in partition_cols
        )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}.{suffix}"
        written_dirs = set()
        chunks = (
            batch[group_slice]
            for batch in filter(len, batches)
            for group_slice in find_group_slices(batch, partition_cols)
        )
        for partition_dir, partition_chunks in groupby(chunks, get_partition_dir):
            if partition_dir in written_dirs:
                raise ValueError(
                    f"The rows for {partition_dir} aren't sorted by {', '.join(partition_cols)}"
                )
            written_dirs.add(partition_dir)
            fs.create_dir(f"{root}/{partition_dir}")
            temp_path = f"{root}/{partition_dir}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**16
            ) as file:
                write_file(
                    file,
                    (chunk.drop_columns(partition_cols) for chunk in partition_chunks),
                )
            fs.move(temp_path, f"{root}/{partition_dir}/{file_name}")
        yield pa.record_batch({"n_files": [len(written_dirs)]})

    df.mapInArrow(write_batches, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()


def _write_parquet(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    """Write Parquet with statistics for timestamps only: Arrow omits NaN from min/max, while Spark sorts it highest."""
    first_batch = next(batches)
    timestamp_cols = [
        field.name for field in first_batch.schema if pa.types.is_timestamp(field.type)
    ]
    with pq.ParquetWriter(
        file,
        first_batch.schema,
        use_dictionary=False,
        write_statistics=timestamp_cols,
        write_page_checksum=True,
        store_schema=False,
    ) as writer:
        writer.write_batch(first_batch)
        for batch in batches:
            writer.write_batch(batch)


def _write_text(file: pa.NativeFile, batches: Iterable[pa.RecordBatch]) -> None:
    for batch in batches:
        file.write("\n".join([*batch[0].to_pylist(), ""]).encode())


_WRITERS = {
    "parquet": ("snappy.parquet", _write_parquet),
    "text": ("txt", _write_text),
    "json": ("json", _write_text),
}
