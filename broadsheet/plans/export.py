"""Export stored tables for use in external tools."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.files import require_disjoint_paths
from broadsheet.sources.csv import write_csv


def export_table(
    spark: SparkSession, table_path: str, output_path: str, compress: bool = False
) -> DataFrame:
    """Export a Parquet table to CSV, serializing word arrays and full vectors as JSON.

    Uncompressed output is several times the table's size; set `compress` to write Zstandard files.
    Overwrites a previous export, but never a stored table. Returns the exported rows as read back.
    """
    require_disjoint_paths(spark, [table_path], [output_path])
    return write_csv(spark.read.parquet(table_path), output_path, compress)
