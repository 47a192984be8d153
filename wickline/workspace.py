"""Directory layout for pipeline stages, models, reports and rejected input."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.requests import REJECTED_REQUEST_FIELDS
from wickline.schemas import (
    CANDLE_KEY,
    PREDICTION_FIELDS,
    RAW_FIELDS,
    RESPONSE_FIELDS,
    SCALER_FIELDS,
    SERIES_KEY,
    SERIES_FIELDS,
    Fields,
    labeled_fields,
    numeric_columns,
    processed_fields,
    fields_of_type,
)
from wickline.session import new_scratch_dir
from wickline.settings import LabelConfig
from wickline.sources.bundle_store import BundleStore
from wickline.sources.files import latest_version_path, next_version_path
from wickline.sources.keyed import KeyedTable
from wickline.sources.raw_csv import REJECTED_LINE_FIELDS
from wickline.sources.responses import REJECTED_RESPONSE_FIELDS
from wickline.sources.stages import Stage


@dataclass(frozen=True)
class Workspace:
    """A collection of tables, each stored at ``<root>/<name>`` unless ``paths`` overrides its location."""

    spark: SparkSession
    root: str
    labeling: LabelConfig = LabelConfig()
    file_format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession, **kwargs) -> "Workspace":
        """Create an empty workspace in the shared scratch directory."""
        return cls(spark, new_scratch_dir(spark), **kwargs)

    def folder(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}")

    def stage(self, name: str, fields: Fields) -> Stage:
        return Stage(self.spark, self.folder(name), fields, self.file_format)

    def keyed(
        self,
        name: str,
        fields: Fields,
        key_columns: tuple[str, ...],
        precedence: tuple[str, ...] = (),
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.folder(name), fields, key_columns, precedence
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of the named report and read it back. Earlier versions are retained."""
        path = next_version_path(self.spark, f"{self.folder('reports')}/{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def latest_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            latest_version_path(self.spark, f"{self.folder('reports')}/{name}")
        )

    @property
    def raw(self) -> Stage:
        """Typed candles. Rows parsed from a response include its ``fetch_id`` and their ``position`` within it."""
        return self.stage("raw", RAW_FIELDS | {"fetch_id": "bigint", "position": "int"})

    @property
    def bars(self) -> Stage:
        """Candles aggregated from trades."""
        return self.stage("bars", RAW_FIELDS)

    @property
    def compacted(self) -> Stage:
        metadata_fields = fields_of_type(
            ("ingest_id", "n_versions", "position"), "bigint"
        )
        return self.stage(
            "compacted", RAW_FIELDS | metadata_fields | {"is_closed": "boolean"}
        )

    @property
    def processed(self) -> Stage:
        return self.stage("processed", processed_fields(self.labeling.horizon))

    @property
    def labeled(self) -> Stage:
        return self.stage("labeled", labeled_fields(self.labeling.horizon))

    @property
    def labeled_columns(self) -> tuple[str, ...]:
        """The numeric columns of the labeled stage, which a manifest may reference."""
        return numeric_columns(self.labeled.fields)

    @property
    def predictions(self) -> Stage:
        return self.stage("predictions", self.labeled.fields | PREDICTION_FIELDS)

    @property
    def history(self) -> KeyedTable:
        """The latest version of every candle ever stored or fetched."""
        return self.keyed(
            "history",
            RAW_FIELDS | {"version_time": "timestamp", "action": "string"},
            CANDLE_KEY,
        )

    @property
    def scalers(self) -> KeyedTable:
        return self.keyed(
            "scalers", SERIES_FIELDS | {"n_train": "bigint"} | SCALER_FIELDS, SERIES_KEY
        )

    @property
    def bundles(self) -> BundleStore:
        return BundleStore(self.spark, self.folder("bundles"))

    @property
    def responses(self) -> KeyedTable:
        return self.keyed("responses", RESPONSE_FIELDS, ("request_id",))

    @property
    def refused_fetches(self) -> KeyedTable:
        return self.keyed("refused_fetches", REJECTED_RESPONSE_FIELDS, ("fetch_id",))

    @property
    def refused_lines(self) -> KeyedTable:
        return self.keyed(
            "refused_lines", REJECTED_LINE_FIELDS, ("file_name", "line_no", "line")
        )

    @property
    def refused_requests(self) -> KeyedTable:
        return self.keyed("refused_requests", REJECTED_REQUEST_FIELDS, ("request_id",))
