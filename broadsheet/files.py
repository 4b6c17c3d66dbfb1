"""Directory and marker file utilities for any Hadoop-compatible file system."""

import hashlib
import json
import os
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from broadsheet.errors import ConfigurationError

_SUCCESS_MARKER = "_SUCCESS"
_SETTINGS_MARKER = "_SETTINGS-"
_PART_FILE_PREFIX = "part-broadsheet"
_SPARK_ARTIFACTS = (_SUCCESS_MARKER, "_temporary", ".spark-staging-")

# The file prefix identifies data written by this library, even after an interrupted write.
# Restarts use _SUCCESS to detect complete tables, so enable it regardless of the cluster default.
OUTPUT_OPTIONS = {
    "mapreduce.output.basename": _PART_FILE_PREFIX,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a _SUCCESS marker, which Spark writes last."""
    fs, marker = get_filesystem_and_path(spark, f"{path}/{_SUCCESS_MARKER}")
    return fs.exists(marker)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, directory = get_filesystem_and_path(spark, path)
    if not fs.exists(directory):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(directory))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the part files in a Spark output directory."""
    return [name for name in list_names(spark, path) if name.startswith("part-")]


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an output path equals, contains or is nested in an input or another output."""
    seen_paths = {path: _canonicalize_path(spark, path) for path in inputs}
    for output in outputs:
        canonical = _canonicalize_path(spark, output)
        for other, other_canonical in seen_paths.items():
            if canonical.startswith(other_canonical) or other_canonical.startswith(
                canonical
            ):
                raise ConfigurationError(
                    f"The output {output} overlaps {other}; use a new path."
                )
        seen_paths[output] = canonical


def require_safe_overwrite(df: DataFrame, path: str, extension: str) -> None:
    """Raise if `path` contains anything other than this library's output in the same format.

    Also raise if `df` reads from any of the files that would be overwritten.
    """
    spark = df.sparkSession
    existing_files = _list_visible_files(spark, path)
    for name in existing_files:
        if not (name.startswith(_PART_FILE_PREFIX) and extension in name.split(".")):
            raise ConfigurationError(
                f"{path} holds {name}, no earlier output of this kind."
            )
    if existing_files and not {
        file.rpartition("/")[2] for file in df.inputFiles()
    }.isdisjoint(existing_files):
        raise ConfigurationError(
            f"The output {path} overlaps its own input; use a new path."
        )


def _list_visible_files(spark: SparkSession, path: str) -> list[str]:
    """List the file names in a table and its partitions, skipping Spark artifacts and checksums."""
    names = []
    for name in list_names(spark, path):
        if name.startswith(_SPARK_ARTIFACTS) or name.endswith(".crc"):
            continue
        # Listing a regular file returns only its own name.
        is_partition = "=" in name and list_names(spark, f"{path}/{name}") != [name]
        names += (
            _list_visible_files(spark, f"{path}/{name}") if is_partition else [name]
        )
    return names


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path with a trailing slash, resolving local symlinks."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    qualified = fs.makeQualified(hadoop_path)
    if qualified.toUri().getScheme() == "file":
        return f"file:{os.path.realpath(qualified.toUri().getPath()).rstrip('/')}/"
    return f"{qualified.toString().rstrip('/')}/"


def pin_folder_settings(spark: SparkSession, path: str, settings: object) -> None:
    """Record a hash of `settings` in the directory; raise if an earlier run used different ones."""
    settings_json = json.dumps(settings, sort_keys=True, default=sorted)
    marker_name = (
        _SETTINGS_MARKER + hashlib.sha256(settings_json.encode()).hexdigest()[:16]
    )
    if any(
        name.startswith(_SETTINGS_MARKER) and name != marker_name
        for name in list_names(spark, path)
    ):
        raise ConfigurationError(
            f"{path} was made with other inputs or settings; use a new path."
        )
    fs, marker = get_filesystem_and_path(spark, f"{path}/{marker_name}")
    fs.createNewFile(marker)
