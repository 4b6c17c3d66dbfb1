"""The archive partitioned by year, so that each year can be read or overwritten independently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from broadsheet import schemas
from broadsheet.files import OUTPUT_OPTIONS, require_safe_overwrite
from broadsheet.functions.dates import in_year
from broadsheet.sources.parquet import write_table

_YEAR_COLUMN = "issue_year"
_SCHEMA = StructType([*schemas.ISSUES, StructField(_YEAR_COLUMN, IntegerType())])


@dataclass(frozen=True)
class YearlyArchive:
    """Issues partitioned by `issue_year`, with a separate partition for undated issues.

    Writes don't shuffle, because repartitioning by year would skew most of the data to one task.
    """

    spark: SparkSession
    path: str

    def store(self, issues: DataFrame) -> None:
        """Overwrite the entire archive."""
        require_safe_overwrite(issues, self.path, "parquet")
        self._write(issues, "static")

    def replace_year(self, issues: DataFrame, year: int) -> None:
        """Overwrite one year's partition with that year's issues, leaving the others intact."""
        year_df = issues.where(in_year(F.col("issue_date"), year))
        if year_df.isEmpty():
            # Dynamic partition overwrite only replaces partitions that receive rows.
            empty_df = year_df.select(*schemas.ISSUES.names).limit(0)
            write_table(empty_df, f"{self.path}/{_YEAR_COLUMN}={year}")
        else:
            require_safe_overwrite(
                year_df, f"{self.path}/{_YEAR_COLUMN}={year}", "parquet"
            )
            self._write(year_df, "dynamic")

    def read(self, year: int | None = None) -> DataFrame:
        """Read all issues, or a single year using partition pruning."""
        issues = self.spark.read.schema(_SCHEMA).parquet(self.path)
        return issues if year is None else issues.where(F.col(_YEAR_COLUMN) == year)

    def _write(self, issues: DataFrame, overwrite_mode: str) -> None:
        output_df = issues.select(
            *schemas.ISSUES.names, F.year("issue_date").alias(_YEAR_COLUMN)
        )
        writer = output_df.write.options(
            partitionOverwriteMode=overwrite_mode, **OUTPUT_OPTIONS
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=_YEAR_COLUMN)
