"""Read and write Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.errors import InputError
from broadsheet.files import OUTPUT_OPTIONS, require_safe_overwrite
from broadsheet.operators.joins import lookup_join

# Text is about a third smaller with zstd than with Spark's default codec.
COMPRESSION = "zstd"

_FILE_NAME = "_metadata.file_name"
_TIMESTAMPS = {"timestamp", "timestamp_ntz"}


def require_columns(
    actual_schema: StructType, required_schema: StructType, source: str
) -> None:
    """Raise a single InputError listing all required columns that are missing or mistyped."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in required_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"required column '{field.name}' is missing")
        elif actual != expected and {actual, expected} != _TIMESTAMPS:
            errors.append(
                f"column '{field.name}' has type {actual} instead of {expected}"
            )
    if errors:
        raise InputError(f"{source}: {'; '.join(errors)}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Validate the table against `schema`, then read the declared columns.

    Without validation, Spark would silently fill a missing column with nulls.
    """
    require_columns(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads the written files."""
    require_safe_overwrite(rows, path, "parquet")
    rows.write.mode("overwrite").options(**OUTPUT_OPTIONS).parquet(
        path, compression=COMPRESSION
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def find_files_with_keys(scan_df: DataFrame, keys_df: DataFrame) -> set[str]:
    """Return the names of the scanned files that contain any key in `keys_df`.

    The keys must be distinct. Only the key columns are read.
    """
    file_keys_df = scan_df.select(*keys_df.columns, _FILE_NAME)
    matched_df = lookup_join(
        file_keys_df, keys_df, keys_df.columns, "semi", match_nulls=True
    )
    return {
        row.file_name for row in matched_df.select("file_name").distinct().collect()
    }


def filter_by_keys(scan_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the scanned rows that match a key in `keys_df`.

    The keys must be distinct. Non-key columns are read only from files that contain a match.
    """
    pruned_df = scan_df.where(
        F.col(_FILE_NAME).isin(sorted(find_files_with_keys(scan_df, keys_df)))
    )
    return lookup_join(pruned_df, keys_df, keys_df.columns, "semi", match_nulls=True)


def repartition_if_small(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive work. Large scans are unchanged."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    threshold = num_cores // 2
    num_partitions = scan_df.rdd.getNumPartitions()
    if (
        threshold < num_partitions <= num_cores
        and 0 < len(scan_df.inputFiles()) <= threshold
    ):
        # Files split only at row group boundaries, so most partitions may be empty.
        num_partitions = scan_df.select(F.spark_partition_id()).distinct().count()
    return scan_df.repartition(num_cores) if num_partitions <= threshold else scan_df
