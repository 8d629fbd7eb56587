"""Path utilities for any file system that Spark can read."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from patronlens.workspace import generate_unique_name


class Archive(str):
    """A location of CSV files archived as Parquet, regardless of its name or extension."""


def is_archive(location: str) -> bool:
    """Return whether `location` is an `Archive` or ends with `.parquet`.

    The folder's contents are not inspected.
    """
    return isinstance(location, Archive) or location.rstrip("/").endswith(".parquet")


def iter_matching_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the files and folders matching a glob pattern, in descending name order."""
    return (status.getPath().toString() for status in reversed(_glob(spark, pattern)))


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    return len(_glob(spark, pattern)) > 0


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only `path`."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    file_system, path = _resolve(spark, location)
    return file_system.getFileStatus(path).getModificationTime()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


class ManagedFolders:
    """A registry of the folders allocated by this process, the only ones it may delete."""

    def __init__(self):
        self._paths_by_name: dict[str, str] = {}

    def new(self, parent: str, label: str) -> str:
        """Register and return a unique path under `parent`."""
        name = generate_unique_name(label)
        self._paths_by_name[name] = f"{parent}/{name}"
        return self._paths_by_name[name]

    def remove(self, spark: SparkSession, location: str) -> bool:
        """Delete the folder if it was registered by `new`, and return whether it was."""
        managed_path = self._paths_by_name.pop(
            location.rstrip("/").rpartition("/")[2], None
        )
        if managed_path:
            file_system, path = _resolve(spark, managed_path)
            file_system.delete(path, True)
        return managed_path is not None


def _glob(spark: SparkSession, pattern: str):
    file_system, path = _resolve(spark, pattern)
    return file_system.globStatus(path) or []


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
