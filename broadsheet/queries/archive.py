"""Issue-level queries on the archive."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import audits
from broadsheet.operators.paragraphs import DEFAULT_YEAR, attach_labels, select_year
from broadsheet.queries.tables import InputTables
from broadsheet.scratch import scratch_path
from broadsheet.sources.yearly_archive import YearlyArchive


def scan_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full archive, validated against its declared schema."""
    return InputTables(spark, data_dir).issues()


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues published in 1869."""
    return select_year(InputTables(spark, data_dir).issues())


def labelled_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 1869 issues to their series' catalog labels, with one row per issue and label."""
    tables = InputTables(spark, data_dir)
    return attach_labels(select_year(tables.issues()), tables.labels())


def audit_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows with missing values, duplicates or ambiguous keys."""
    return audits.audit_issues(InputTables(spark, data_dir).issues())


def store_archive_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive partitioned by year, overwrite 1869, and read back the volume per year."""
    issues = InputTables(spark, data_dir).issues()
    archive = YearlyArchive(spark, scratch_path(spark, "yearly-archive"))
    archive.store(issues)
    archive.replace_year(issues, DEFAULT_YEAR)
    return audits.yearly_volume(archive.read())
