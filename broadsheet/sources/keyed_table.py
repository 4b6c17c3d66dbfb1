"""A merge-on-read Parquet table that supports upserts by key without a full rewrite."""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from broadsheet.files import list_data_files, is_complete, list_names
from broadsheet.operators.joins import fits_broadcast, lookup_join
from broadsheet.scratch import checkpoint
from broadsheet.sources.parquet import find_files_with_keys, write_table

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
# Compaction writes its data files first, then commits by writing a manifest of all current files.
_REWRITTEN = "rewritten"
_FILE_LIST = "files"
_FOLDER_NAME = re.compile(rf"(\d+)-({_SNAPSHOT}|{_CHANGES}|{_REWRITTEN}|{_FILE_LIST})")

# The base files followed by the files of each delta, as paths relative to the table root.
Layers = list[list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as base files followed by versioned delta folders.

    Writes are atomic and idempotent: each one only adds a folder, which readers ignore until it is
    complete. After `max_changes` upserts, the deltas are compacted into the affected base files.
    A key may have multiple rows, and key comparison is null-safe. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    max_changes: int = 16

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._add_folder(_SNAPSHOT, df.select(*self.schema.names))

    def upsert(self, df: DataFrame, stale_keys: DataFrame | None = None) -> None:
        """Delete the existing rows for every key in `df` or `stale_keys`, then insert `df`."""
        changes = df.select(*self.schema.names, F.lit(False).alias("_removal"))
        if stale_keys is not None:
            tombstones = stale_keys.select(*self.keys, F.lit(True).alias("_removal"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = checkpoint(changes)
        if changes.isEmpty():
            return
        self._add_folder(_CHANGES, changes)
        if len(_list_active_folders(self.spark, self.path)) > self.max_changes:
            self.compact()

    def compact(self) -> None:
        """Merge the deltas into the base so reads need no join. Rewrites only affected files."""
        base_files, *deltas = _list_layers(self.spark, self.path)
        if not deltas:
            return
        affected, unaffected = self._divide(base_files, self._changed_keys(deltas))
        folder = self._add_folder(_REWRITTEN, self._current_rows([affected, *deltas]))
        files = pa.array(
            unaffected + _list_folder_files(self.spark, self.path, folder), pa.string()
        )
        manifest = self.spark.createDataFrame(pa.table({"file": files}))
        self._add_folder(_FILE_LIST, manifest.coalesce(1))

    def read(self, filter_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to `filter_keys`.

        `filter_keys` must be distinct and may have some or all of the key columns. Files are pruned
        by scanning just the key columns, so only matching files are read in full.
        """
        layers = _list_layers(self.spark, self.path)
        base_files, *deltas = layers
        if filter_keys is not None:
            matching_files = set(self._divide(list(chain(*layers)), filter_keys)[0])
            df = self._current_rows(
                [sorted(matching_files.intersection(layer)) for layer in layers]
            )
            return lookup_join(
                df, filter_keys, filter_keys.columns, "semi", match_nulls=True
            )
        if not deltas or fits_broadcast(self._changed_keys(deltas)):
            return self._current_rows(layers)
        affected, unaffected = self._divide(base_files, self._changed_keys(deltas))
        return self._current_rows([affected, *deltas]).union(
            self._current_rows([unaffected])
        )

    def _current_rows(self, layers: Layers) -> DataFrame:
        """Merge the layers, keeping each key's rows from the latest layer that contains it."""
        base = self._scan(layers[0])
        deltas = [files for files in layers[1:] if files]
        if not deltas:
            return base.drop("_removal")
        unchanged = lookup_join(
            base, self._changed_keys(deltas), self.keys, "anti", match_nulls=True
        )
        upserted = self._last_changes(deltas).where(~F.col("_removal").eqNullSafe(True))
        return unchanged.unionByName(upserted).select(*self.schema.names)

    def _last_changes(self, deltas: Layers) -> DataFrame:
        if len(deltas) == 1:
            return self._scan(deltas[0])
        layer_dfs = (
            self._scan(files).withColumn("_layer", F.lit(layer_index))
            for layer_index, files in enumerate(deltas)
        )
        changes = reduce(DataFrame.union, layer_dfs)
        last_layer_per_key = changes.groupBy(*self.keys).agg(
            F.max("_layer").alias("_last_layer")
        )
        joined = lookup_join(
            changes, last_layer_per_key, self.keys, "left", match_nulls=True
        )
        return joined.where(F.col("_layer") == F.col("_last_layer")).drop(
            "_layer", "_last_layer"
        )

    def _changed_keys(self, deltas: Layers) -> DataFrame:
        return self._scan(list(chain(*deltas))).select(*self.keys).distinct()

    def _divide(self, files: list[str], keys: DataFrame) -> tuple[list[str], list[str]]:
        """Split `files` into those that contain any of `keys` and those that don't."""
        matching_names = (
            find_files_with_keys(self._scan(files), keys) if files else set()
        )
        matching_files = [
            file for file in files if file.rpartition("/")[2] in matching_names
        ]
        return matching_files, sorted(set(files).difference(matching_files))

    def _scan(self, files: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("_removal", BooleanType())])
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{file}" for file in files]
        )

    def _add_folder(self, folder_type: str, df: DataFrame) -> str:
        matches = map(_FOLDER_NAME.fullmatch, list_names(self.spark, self.path))
        version = max((int(match[1]) for match in matches if match), default=0) + 1
        folder = f"{version:010d}-{folder_type}"
        write_table(df, f"{self.path}/{folder}")
        return folder


def list_obsolete_paths(spark: SparkSession, path: str) -> list[str]:
    """List the folders and files that the current version of a keyed table no longer references.

    They are safe to delete once all reads that started before the last compaction have finished.
    """
    base_files = set(_list_layers(spark, path)[0])
    oldest_active_folder = min(_list_active_folders(spark, path), default="")
    obsolete_paths = []
    for folder in filter(_FOLDER_NAME.fullmatch, list_names(spark, path)):
        if folder < oldest_active_folder:
            files = set(_list_folder_files(spark, path, folder))
            obsolete_paths += (
                sorted(files - base_files) if files & base_files else [folder]
            )
    return [f"{path}/{name}" for name in obsolete_paths]


def _list_active_folders(spark: SparkSession, path: str) -> list[str]:
    """List the latest committed snapshot or manifest and later committed deltas, oldest first."""
    active_folders = []
    for name in reversed(list_names(spark, path)):
        is_candidate = _FOLDER_NAME.fullmatch(name) and not name.endswith(_REWRITTEN)
        if is_candidate and is_complete(spark, f"{path}/{name}"):
            active_folders.append(name)
            if not name.endswith(_CHANGES):
                break
    return active_folders[::-1]


def _list_layers(spark: SparkSession, path: str) -> Layers:
    layers: Layers = [[]]
    for folder in _list_active_folders(spark, path):
        if folder.endswith(_CHANGES):
            layers.append(_list_folder_files(spark, path, folder))
        elif folder.endswith(_SNAPSHOT):
            layers[0] = _list_folder_files(spark, path, folder)
        else:
            layers[0] = (
                spark.read.parquet(f"{path}/{folder}").toArrow()["file"].to_pylist()
            )
    return layers


def _list_folder_files(spark: SparkSession, path: str, folder: str) -> list[str]:
    return [f"{folder}/{name}" for name in list_data_files(spark, f"{path}/{folder}")]
