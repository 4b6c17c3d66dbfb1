"""Stateless streaming jobs over raw issues or deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet import schemas
from broadsheet.models.issue_scores import score_issues
from broadsheet.models.linear import LinearModel
from broadsheet.operators.feeds import DELIVERIES, accepted_deliveries
from broadsheet.operators.paragraphs import CleaningConfig, clean_paragraphs
from broadsheet.sources.fed_table import CdcTable
from broadsheet.sources.parquet import repartition_if_small
from broadsheet.streaming.runner import StreamTarget


def append_paragraphs(
    issues: DataFrame, target: StreamTarget, labels: DataFrame, cleaning: CleaningConfig
) -> StreamingQuery:
    """Label and clean incoming issues, and append their paragraphs to the target table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        paragraphs = clean_paragraphs(
            repartition_if_small(batch_df), labels.drop("metadata"), cleaning
        )
        target.append(paragraphs.select(*schemas.PARAGRAPHS.names), batch_id)

    return target.start(issues, write_batch)


def append_issue_scores(
    issues: DataFrame,
    target: StreamTarget,
    model: LinearModel,
    cleaning: CleaningConfig,
) -> StreamingQuery:
    """Score incoming issues, and append each issue's mean score and vote to the target table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Assign row IDs before the shuffle so that they are deterministic across task retries.
        indexed_df = repartition_if_small(
            batch_df.withColumn("row_id", F.monotonically_increasing_id())
        )
        target.append(score_issues(indexed_df, "row_id", model, cleaning), batch_id)

    return target.start(issues, write_batch)


def merge_deliveries(deliveries: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Merge upserts and deletes, which may arrive out of order, into a `CdcTable` of issues."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        CdcTable(batch_df.sparkSession, target.table, DELIVERIES).merge(batch_df)

    return target.start(accepted_deliveries(deliveries), write_batch)
