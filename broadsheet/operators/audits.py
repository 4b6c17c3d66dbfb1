"""Data quality checks on the raw inputs, and row counts for each stage of the dataset build."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import in_year
from broadsheet.functions.scores import has_party_label
from broadsheet.functions.text import text_digest
from broadsheet.operators.catalog import has_report
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.paragraphs import DEFAULT_YEAR, CleaningConfig, select_year
from broadsheet.operators.splits import TEST, TRAIN, SeriesSplit
from broadsheet.operators.summaries import summary_rows, total


def audit_issues(issues: DataFrame) -> DataFrame:
    """Count rows with null values, exact duplicates or non-unique keys.

    Each aggregation rolls the previous one up to a coarser key, so the archive is scanned once and
    no text is shuffled.
    """
    series = F.col("series")
    issue = F.col("issue")
    n_rows = F.col("total")

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, n_rows))

    distinct_df = issues.groupBy(
        "series", "issue", "issue_date", text_digest(F.col("text")).alias("digest")
    ).agg(F.count("*").alias("total"))
    is_duplicate_key = series.isNotNull() & issue.isNotNull() & (F.sum(n_rows) > 1)
    findings = {
        "total": F.sum(n_rows),
        "null_series": count_rows_where(series.isNull()),
        "null_issue": count_rows_where(issue.isNull()),
        "null_date": count_rows_where(F.col("issue_date").isNull()),
        "null_text": count_rows_where(F.col("digest").isNull()),
        "repeated_row": count_rows_where(n_rows > 1),
        "repeated_key": F.when(is_duplicate_key, F.sum(n_rows)),
    }
    per_issue_df = (
        distinct_df.groupBy("series", "issue")
        .agg(*[count.alias(name) for name, count in findings.items()])
        .groupBy("issue")
        .agg(
            *[F.sum(name).alias(name) for name in findings],
            F.when(issue.isNotNull() & (F.count(series) > 1), F.sum(n_rows)).alias(
                "shared_issue"
            ),
        )
    )
    aggs_by_finding = {
        name: {"n_rows": total(name)} for name in [*findings, "shared_issue"]
    }
    return summary_rows(per_issue_df, "finding", aggs_by_finding)


def yearly_volume(archive: DataFrame) -> DataFrame:
    """Count rows, distinct series and characters per `issue_year`."""
    return archive.groupBy("issue_year").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("series").alias("n_series"),
        total(F.length("text")).alias("n_chars"),
    )


def catalog_coverage(
    issues: DataFrame, catalog: DataFrame, year: int | None = DEFAULT_YEAR
) -> DataFrame:
    """Report for each series whether the label join matches, drops or duplicates its issues."""
    issue_rows_df = select_year(issues, year).select(
        "series", F.lit(1).alias("n_issue_rows")
    )
    catalog_rows_df = catalog.select(
        "series",
        F.lit(1).alias("n_catalog_rows"),
        has_report().cast("int").alias("n_label_rows"),
    )
    status = (
        F.when(F.col("n_issue_rows") == 0, "no_issues")
        .when(F.col("n_catalog_rows") == 0, "uncatalogued")
        .when(F.col("n_label_rows") == 0, "placeholder")
        .when(F.col("n_label_rows") > 1, "multiplied")
        .otherwise("ok")
    )
    count_cols = ["n_issue_rows", "n_catalog_rows", "n_label_rows"]
    return (
        issue_rows_df.unionByName(catalog_rows_df, allowMissingColumns=True)
        .where(F.col("series").isNotNull())
        .groupBy("series")
        .agg(*[total(name).alias(name) for name in count_cols])
        .withColumn("status", status)
    )


def dataset_funnel(
    issues: DataFrame,
    labels: DataFrame,
    cleaning: CleaningConfig,
    split: SeriesSplit = SeriesSplit(),
) -> DataFrame:
    """Count the rows remaining after each stage of the dataset build.

    Each issue is cleaned once and weighted by its label count, so all stages share one pass.
    """
    label_counts_df = (
        cleaning.labels_to_attach(labels)
        .groupBy("series")
        .agg(
            F.count("*").alias("n_labels"),
            F.count_if(has_party_label()).alias("n_party_labels"),
        )
    )
    n_labels = F.col("n_labels")
    n_kept = F.col("n_kept")
    is_in_year = in_year(F.col("issue_date"), cleaning.year)
    is_catalogued = is_in_year & n_labels.isNotNull()
    issues, paragraphs = cleaning.normalized_pieces(issues)
    keep_mask = F.transform(paragraphs, cleaning.keeps)
    per_issue_df = (
        issues.withColumn("verdicts", F.when(is_in_year, keep_mask))
        .withColumn("n_pieces", F.array_size("verdicts"))
        .withColumn("n_kept", F.array_size(F.array_remove("verdicts", False)))
        .select("series", "issue_date", "n_pieces", "n_kept")
    )
    split_name = split.series_side()
    stage_counts = {
        "archive": F.count("*"),
        "in_year": F.count_if(is_in_year),
        "catalogued": F.count_if(is_catalogued),
        "labelled": total(F.when(is_in_year, n_labels)),
        "paragraphs": total(F.col("n_pieces") * n_labels),
        "kept": total(n_kept * n_labels),
        TRAIN: total(F.when(split_name == TRAIN, n_kept * F.col("n_party_labels"))),
        TEST: total(F.when(split_name == TEST, n_kept * n_labels)),
    }
    return summary_rows(
        lookup_join(per_issue_df, label_counts_df, ["series"], "left"),
        "stage",
        {stage: {"n_rows": count} for stage, count in stage_counts.items()},
    )
