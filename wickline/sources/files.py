"""Directory and file name utilities for any Hadoop file system that Spark is configured to use."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wickline.session import get_parallelism

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.RLock()


def escape_name(text: Column) -> Column:
    """Escape a string as an ASCII file name that Spark won't treat as a hidden file or a glob pattern.

    Unsafe bytes are percent-encoded with ``~`` in place of ``%``, so they pass through Spark's own escaping unchanged
    and don't depend on the system locale.
    """
    name = F.url_encode(text)
    for pattern, replacement in (
        ("%", "~"),
        (r"\+", "~20"),
        (r"\*", "~2A"),
        ("^_", "~5F"),
        (r"^\.", "~2E"),
    ):
        name = F.regexp_replace(name, pattern, replacement)
    return F.when(text.rlike("[^0-9A-Za-z]"), name).otherwise(text)


def unescape_name(name: Column) -> Column:
    """Decode a name produced by ``escape_name``."""
    decoded = F.try_url_decode(F.replace(name, F.lit("~"), F.lit("%")))
    return F.when(name.contains("~"), F.coalesce(decoded, name)).otherwise(name)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any entry in the directory matches the glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, f"{directory}/{pattern}")
    return bool(len(fs.globStatus(glob_path) or []))


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Cap partition discovery parallelism for readers created in this context, unless the session already sets it.

    By default Spark launches one task per directory, and the task overhead far exceeds the listing time.
    """
    with _listing_lock:
        is_default = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
        if is_default:
            spark.conf.set(_LISTING_PARALLELISM_KEY, get_parallelism(spark))
        try:
            yield
        finally:
            if is_default:
                spark.conf.unset(_LISTING_PARALLELISM_KEY)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or mounted file system (``file:``) rather than in a storage service."""
    return qualify_path(spark, path).startswith("file:")


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if it doesn't exist and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and commit it to ``path`` with a single rename on success."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    staging_dir = f"{parent}{separator}.draft-{uuid.uuid4().hex}"
    yield staging_dir
    if exists(spark, path):
        raise FileExistsError(
            f"Another job has created {path} meanwhile; this one's rows are in {staging_dir}"
        )
    move(spark, staging_dir, path)


def list_committed_dirs(
    spark: SparkSession, parent: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of directories in ``parent`` that start with ``prefix`` and have a ``_SUCCESS`` marker."""
    fs, glob_path = _get_fs_and_path(spark, f"{parent}/{prefix}*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(glob_path) or []
    )


def new_version_path(parent: str, version: int, kind: str) -> str:
    """Return a path that sorts by version, then kind. It is unique per attempt, so nothing is ever overwritten."""
    return f"{parent}/{version_prefix(version)}{kind}-{uuid.uuid4().hex[:8]}"


def version_prefix(version: int) -> str:
    return f"{version:012d}-"


def next_version_number(spark: SparkSession, parent: str) -> int:
    """Return the latest committed version number plus one, or 0 if no version has been committed."""
    committed_dirs = list_committed_dirs(spark, parent)
    return int(committed_dirs[-1].partition("-")[0]) + 1 if committed_dirs else 0


def next_version_path(spark: SparkSession, parent: str) -> str:
    """Return a path for the next version in ``parent``. Once committed, ``latest_version_path`` returns it."""
    return new_version_path(parent, next_version_number(spark, parent), "version")


def latest_version_path(spark: SparkSession, parent: str) -> str:
    """Return the latest committed path generated by ``next_version_path``."""
    committed_dirs = list_committed_dirs(spark, parent)
    if not committed_dirs:
        raise FileNotFoundError(f"Nothing has been saved in {parent}")
    return f"{parent}/{committed_dirs[-1]}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
