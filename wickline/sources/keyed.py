"""Merge-on-read tables with upsert by key, stored as plain Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.selection import get_latest_records
from wickline.schemas import Fields, to_ddl
from wickline.sources.files import (
    list_committed_dirs,
    next_version_number,
    new_version_path,
    version_prefix,
)
from wickline.sources.tables import create_empty_df

# Compaction fan-in: the number of same-level directories merged into one when ``folds`` is enabled.
FOLD_EVERY = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table where each upsert appends a numbered directory of changes and reads return the latest row per key.

    Upsert cost depends on the number of changed rows, not on table size. An interrupted write leaves existing rows
    intact, because a directory is only visible once Spark has committed it. Only one writer at a time is supported.

    Rows with the same key are ranked by the ``precedence`` columns and then by ``revision``; the highest wins.

    ``folds`` enables tiered compaction: every 16 upserts are merged into a snapshot, every 16 snapshots into a larger
    one, and so on. Readers then open a few dozen directories, regardless of how long a stream has been writing.
    """

    spark: SparkSession
    path: str
    fields: Fields
    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    folds: bool = False

    def upsert(self, df: DataFrame, revision: int | None = None) -> int:
        """Write ``df`` as the given revision (by default, the next one) and return the revision number."""
        revision = self.next_revision() if revision is None else revision
        changes_df = df.select(*self.fields, F.expr(f"{revision}L AS revision"))
        changes_df.write.parquet(new_version_path(self.path, revision, "changes"))
        compaction_span = 1
        while self.folds and (revision + 1) % (compaction_span * FOLD_EVERY) == 0:
            compaction_span *= FOLD_EVERY
        if compaction_span > 1:
            self._fold(revision + 1 - compaction_span, revision)
        return revision

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key with its ``revision``, optionally using only revisions below ``before``."""
        return get_latest_records(
            self.versions(before), self.key, [*self.precedence, "revision"]
        )

    def versions(self, before: int | None = None, min_revision: int = 0) -> DataFrame:
        """Return the rows written so far, including superseded ones. Later upserts don't affect the result."""
        paths = []
        for dir_name in reversed(list_committed_dirs(self.spark, self.path)):
            first_revision, last_revision = _parse_revision_range(dir_name)
            if min_revision <= last_revision and (
                before is None or last_revision < before
            ):
                paths.append(f"{self.path}/{dir_name}")
                before = first_revision
        if not paths:
            return create_empty_df(self.spark, self._stored_fields)
        return self.spark.read.schema(to_ddl(self._stored_fields)).parquet(*paths)

    def changes(self) -> DataFrame:
        """Return all upserted rows as a streaming change feed for downstream jobs."""
        return self.spark.readStream.schema(to_ddl(self._stored_fields)).parquet(
            f"{self.path}/*-changes-*"
        )

    def compact(self) -> None:
        """Write the current rows as a snapshot that subsequent reads start from. No directories are deleted."""
        if next_revision := self.next_revision():
            self._fold(0, next_revision - 1)

    def next_revision(self) -> int:
        return next_version_number(self.spark, self.path)

    def has_revision(self, revision: int) -> bool:
        return bool(
            list_committed_dirs(self.spark, self.path, version_prefix(revision))
        )

    def _fold(self, first_revision: int, last_revision: int) -> None:
        """Compact a revision range into a snapshot of its latest rows, sorted by time to enable data skipping."""
        latest_df = get_latest_records(
            self.versions(last_revision + 1, first_revision),
            self.key,
            [*self.precedence, "revision"],
        )
        if "open_time" in self.fields:
            latest_df = latest_df.sortWithinPartitions("open_time")
        latest_df.write.parquet(
            new_version_path(
                self.path,
                last_revision,
                f"fold{first_revision}" if first_revision else "snapshot",
            )
        )

    @property
    def _stored_fields(self) -> Fields:
        return self.fields | {"revision": "bigint"}


def _parse_revision_range(dir_name: str) -> tuple[int, int]:
    """Return a directory's first and last revision. Among ranges with the same end, the widest sorts last."""
    last_revision, kind, _ = dir_name.split("-")
    return int(
        {"changes": last_revision, "snapshot": 0}.get(kind, kind.removeprefix("fold"))
    ), int(last_revision)
