"""Workspace tables maintained by streaming jobs.

Each table is written by a single stream, whose checkpoint is stored in the table's directory.
"""

from dataclasses import dataclass, replace

from wickline.operators.bars import TRADE_KEY
from wickline.schemas import (
    CANDLE_KEY,
    INPUT_TABLES,
    KEY_FIELDS,
    LABEL_FIELDS,
    RAW_FIELDS,
    SERIES_KEY,
    SERVING_FEATURES,
    SIGNAL_FIELDS,
    Fields,
    forward_columns,
    fields_of_type,
)
from wickline.sources.keyed import KeyedTable
from wickline.workspace import Workspace

_REASON_SCHEMA = {"reason": "string"}


@dataclass(frozen=True)
class LiveTables:
    """Definitions of the streaming tables, all stored under the workspace's ``live`` directory."""

    workspace: Workspace

    @property
    def raw(self) -> KeyedTable:
        """Closed candles from responses. The highest ``fetch_id`` takes precedence, regardless of arrival order."""
        return self._table(
            "raw",
            RAW_FIELDS | {"fetch_id": "bigint"},
            CANDLE_KEY,
            precedence=("fetch_id",),
        )

    @property
    def accepted_trades(self) -> KeyedTable:
        """Valid, on-time trades, each with the open time of its candle."""
        return self._table(
            "accepted_trades",
            INPUT_TABLES["trades"] | {"open_time": "timestamp"},
            TRADE_KEY,
        )

    @property
    def bars(self) -> KeyedTable:
        """Candles aggregated from trades, each with the latest arrival time among its trades."""
        return self._table("bars", RAW_FIELDS | {"arrived_at": "timestamp"}, CANDLE_KEY)

    @property
    def features(self) -> KeyedTable:
        return self._table(
            "features",
            KEY_FIELDS | fields_of_type(SERVING_FEATURES, "double"),
            CANDLE_KEY,
        )

    @property
    def bar_features(self) -> KeyedTable:
        return self._moved(self.features, "bar_features")

    @property
    def labels(self) -> KeyedTable:
        price_fields = fields_of_type(
            ("close", *forward_columns(self.workspace.labeling.horizon)), "double"
        )
        return self._table(
            "labels", KEY_FIELDS | price_fields | LABEL_FIELDS, CANDLE_KEY
        )

    @property
    def signals(self) -> KeyedTable:
        """Signals, each with its bundle revision if the bundle was loaded from a bundle store."""
        metadata_fields = {"status": "string", "bundle_revision": "bigint"}
        return self._table(
            "signals", KEY_FIELDS | SIGNAL_FIELDS | metadata_fields, CANDLE_KEY
        )

    @property
    def bundle_statuses(self) -> KeyedTable:
        """Status per symbol: ``ok`` if its latest candles could be scored, otherwise what its bundle was missing."""
        return self._table(
            "bundle_statuses",
            fields_of_type(("symbol", "status"), "string"),
            ("symbol",),
        )

    @property
    def responses(self) -> KeyedTable:
        return self._moved(self.workspace.responses, "responses")

    @property
    def verdicts(self) -> KeyedTable:
        """The class assigned to each candle by each ``source`` (a model or the ground truth)."""
        fields = KEY_FIELDS | {
            "day": "date",
            "source": "string",
            "class_id": "int",
            "version": "bigint",
        }
        return self._table(
            "verdicts", fields, (*CANDLE_KEY, "source"), precedence=("version",)
        )

    @property
    def daily_accuracy(self) -> KeyedTable:
        key_fields = {"day": "date", "timeframe": "string", "model": "string"}
        return self._table(
            "daily_accuracy",
            key_fields | fields_of_type(("n_votes", "n_correct"), "bigint"),
            tuple(key_fields),
        )

    @property
    def results(self) -> tuple[KeyedTable, ...]:
        """The output tables that grow with every micro-batch."""
        derived_tables = (
            self.features,
            self.labels,
            self.signals,
            self.verdicts,
            self.daily_accuracy,
        )
        return self.raw, self.responses, self.bars, self.bar_features, *derived_tables

    @property
    def refused_fetches(self) -> KeyedTable:
        return self._moved(self.workspace.refused_fetches, "refused_fetches")

    @property
    def refused_trades(self) -> KeyedTable:
        return self._table(
            "refused_trades", INPUT_TABLES["trades"] | _REASON_SCHEMA, TRADE_KEY
        )

    @property
    def refused_candles(self) -> KeyedTable:
        return self._table(
            "refused_candles", INPUT_TABLES["candles"] | _REASON_SCHEMA, ("ingest_id",)
        )

    @staticmethod
    def history(table: KeyedTable, fields: Fields) -> KeyedTable:
        """Return the table of candles accepted by the stream that writes ``table``."""
        return replace(
            table,
            path=f"{table.path}_history",
            fields=KEY_FIELDS | fields,
            precedence=("version",),
        )

    @staticmethod
    def states(table: KeyedTable, fields: Fields) -> KeyedTable:
        """Return the per-series state table for the stream that writes ``table``."""
        return KeyedTable(
            table.spark, f"{table.path}_states", fields, SERIES_KEY, folds=True
        )

    def _table(
        self,
        name: str,
        fields: Fields,
        key_columns: tuple[str, ...],
        precedence: tuple[str, ...] = (),
    ) -> KeyedTable:
        return self._moved(
            self.workspace.keyed(name, fields, key_columns, precedence), name
        )

    def _moved(self, table: KeyedTable, name: str) -> KeyedTable:
        return replace(
            table, path=f"{self.workspace.folder('live')}/{name}", folds=True
        )
