"""Derive party labels from the tags in a newspaper directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.csv_lines import is_well_formed, split_fields
from broadsheet.labels import DEMOCRATIC, INDEPENDENT, LABEL_NAMES, OTHER, REPUBLICAN

# Directory format: the tag separator, and placeholder values that don't describe a publication.
TAG_SEPARATOR = "; "
PLACEHOLDERS = ("xref", "(no report.)")

TAG_PRIORITY = (DEMOCRATIC, REPUBLICAN, INDEPENDENT)


def has_report() -> Column:
    """Check whether a catalog row's `contents` is neither null nor a placeholder."""
    return F.col("contents").isNotNull() & ~F.col("contents").isin(*PLACEHOLDERS)


def drop_keyless(catalog: DataFrame) -> DataFrame:
    """Drop entries with a null `series` key."""
    return catalog.dropna(subset="series")


def drop_placeholders(catalog: DataFrame) -> DataFrame:
    """Drop entries whose `contents` is null or a placeholder."""
    return catalog.where(has_report())


def assign_labels(
    catalog: DataFrame, priority: Sequence[float] = TAG_PRIORITY
) -> DataFrame:
    """Add `issue_label`: the first label in `priority` whose name exactly matches a tag.

    Falls back to `OTHER`. The original `contents` column is renamed to `metadata`.
    """
    tags = F.split("contents", TAG_SEPARATOR)
    matches = [
        F.when(F.array_contains(tags, LABEL_NAMES[label]), label) for label in priority
    ]
    labelled = catalog.withColumn("issue_label", F.coalesce(*matches, F.lit(OTHER)))
    return labelled.withColumnRenamed("contents", "metadata")


def label_catalog(
    catalog: DataFrame, priority: Sequence[float] = TAG_PRIORITY
) -> DataFrame:
    """Label every valid catalog entry, without deduplicating series."""
    return assign_labels(drop_placeholders(drop_keyless(catalog)), priority)


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one row per series, keeping the minimum label and flagging conflicts.

    Ties are broken by the remaining columns, such as `metadata`, in ascending order.
    """
    extra_cols = labels.drop("series", "issue_label").columns
    return (
        labels.groupBy("series")
        .agg(
            F.min(F.struct("issue_label", *extra_cols)).alias("best"),
            F.count("*").alias("n_entries"),
            (F.min("issue_label") != F.max("issue_label")).alias("conflicting"),
        )
        .select("series", "best.*", "n_entries", "conflicting")
    )


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines into the directory columns and a `status`.

    Headers and empty lines are skipped. Malformed lines get null fields.
    """
    line = F.col("raw_line")
    columns = schemas.DIRECTORY.names
    fields = F.col("fields")
    return (
        lines.where(~line.isin("", ",".join(columns)))
        .withColumn(
            "fields", F.when(is_well_formed(line, len(columns)), split_fields(line))
        )
        .withColumn("status", F.when(fields.isNull(), "malformed").otherwise("ok"))
        .withColumns({name: fields[index] for index, name in enumerate(columns)})
        .drop("fields")
    )
