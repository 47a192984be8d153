"""Stage tables, partitioned by series. Each run overwrites only the partitions of the series it processed."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.blocks import block_number
from wickline.schemas import SERIES_KEY, Fields, to_ddl, validate_schema
from wickline.session import (
    CODEGEN_CONFIG,
    by_default,
    materialize,
    repartition_for_compute,
    get_parallelism,
)
from wickline.sources.files import (
    escape_name,
    exists,
    is_mounted,
    listing_in_bulk,
    unescape_name,
)
from wickline.sources.folders import overwrite_partitions
from wickline.sources.tables import create_empty_df

# Options per file format. Parquet dictionary encoding is disabled because prices and indicators have high cardinality.
FORMAT_OPTIONS = {
    "parquet": {
        "parquet.enable.dictionary": "false",
        "parquet.page.verify-checksum.enabled": "true",
    },
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
        "timeZone": "UTC",
    },
}
# On a mounted disk, Hadoop writes a checksum file for every series, which costs as much as writing a short series.
# Parquet pages already have their own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Candle rows are small, so the row limit is enough to bound an Arrow batch. With any lower byte limit, Spark measures
# the batch size after every row.
_UNLIMITED_ARROW_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


def escape_partition_values(df: DataFrame, *columns: str) -> DataFrame:
    """Escape string columns for use as partition directory names."""
    return df.withColumns({name: escape_name(F.col(name)) for name in columns})


def unescape_partition_values(df: DataFrame, *columns: str) -> DataFrame:
    """Reverse ``escape_partition_values``, restoring empty partition values, which Spark reads as null."""
    return df.withColumns(
        {name: F.coalesce(unescape_name(F.col(name)), F.lit("")) for name in columns}
    )


@dataclass(frozen=True)
class Stage:
    """Candle rows partitioned by symbol and timeframe. A long series spans several files, each sorted by time."""

    spark: SparkSession
    path: str
    fields: Fields
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"A stage is stored as {' or '.join(FORMAT_OPTIONS)}, not {self.file_format!r}"
            )

    def read(self, check: bool = False, placeholders: bool = False) -> DataFrame:
        """Read the stage, or an empty DataFrame if it doesn't exist. Symbol and timeframe filters prune partitions.

        ``check`` raises on a Parquet schema mismatch (e.g. files written for another horizon) where Spark would read
        nulls; CSV headers are always validated. ``placeholders`` includes a row of nulls for each truncated series.
        """
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.fields)
        with listing_in_bulk(self.spark):
            df = self.spark.read.load(
                self.path,
                self.file_format,
                to_ddl(self.fields),
                **FORMAT_OPTIONS[self.file_format],
            )
        if check and self.file_format == "parquet":
            data_fields = {
                name: sql_type
                for name, sql_type in self.fields.items()
                if name not in SERIES_KEY
            }
            for (file_path,) in df.select("_metadata.file_path").take(1):
                validate_schema(
                    self.spark.read.parquet(unquote(file_path)),
                    data_fields,
                    f"the stage {self.path}",
                )
        df = unescape_partition_values(df, *SERIES_KEY).select(*self.fields)
        return df if placeholders else df.filter("open_time IS NOT NULL")

    def replace(
        self, df: DataFrame, worked_on: DataFrame | None = None, clustered: bool = False
    ) -> None:
        """Overwrite the partition of every series in ``df``. Idempotent, so an interrupted write can be retried.

        ``worked_on`` lists the symbol and timeframe of every series the run processed; those with no output rows are
        truncated. ``clustered`` skips a shuffle when each task already holds long contiguous ranges of a few series.
        """
        validate_schema(df, self.fields, f"the rows for {self.path}")
        with by_default(self.spark, CODEGEN_CONFIG | _UNLIMITED_ARROW_BATCH_CONFIG):
            self._write(df.select(*self.fields), worked_on, clustered)

    def _write(
        self, df: DataFrame, worked_on: DataFrame | None, clustered: bool
    ) -> None:
        if worked_on is not None and exists(self.spark, self.path):
            df = materialize(df)
            df = df.unionByName(
                self._placeholders(worked_on, df), allowMissingColumns=True
            )
        if self.file_format == "csv":
            # Range partitioning keeps a series' files in time order for non-Spark readers, but needs a second pass.
            df = materialize(df).repartitionByRange(
                get_parallelism(self.spark), *SERIES_KEY, "open_time"
            )
        elif not clustered:
            df = repartition_for_compute(df, *SERIES_KEY, block_number(df))
        df = escape_partition_values(df, *SERIES_KEY).sortWithinPartitions(
            *SERIES_KEY, "open_time"
        )
        overwrite_partitions(
            df, self.path, SERIES_KEY, self.file_format, self._write_options()
        )

    def _write_options(self) -> dict[str, str]:
        if self.file_format == "parquet" and is_mounted(self.spark, self.path):
            return FORMAT_OPTIONS["parquet"] | _NO_CHECKSUM_OPTIONS
        return FORMAT_OPTIONS[self.file_format]

    def _placeholders(self, worked_on: DataFrame, df: DataFrame) -> DataFrame:
        """Return a key-only row per series to truncate, since Spark only overwrites partitions that receive rows."""
        return (
            worked_on.select(*SERIES_KEY)
            .distinct()
            .join(df.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_anti")
        )
