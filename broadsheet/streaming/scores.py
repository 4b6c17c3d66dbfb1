"""Reports that are updated incrementally from a stream of scored paragraphs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from broadsheet import schemas
from broadsheet.functions.text import text_digest
from broadsheet.operators.leanings import series_exemplars, with_side_probability
from broadsheet.operators.metrics import daily_accuracy
from broadsheet.operators.votes import confident, issue_votes
from broadsheet.sources.keyed_table import KeyedTable
from broadsheet.streaming.runner import StreamTarget


@dataclass(frozen=True)
class StreamingReport:
    """A streaming aggregation with one state row per key. Each batch upserts the updated rows."""

    aggregate: Callable[[DataFrame], DataFrame]
    schema: StructType
    key: str

    def start(self, predictions: DataFrame, target: StreamTarget) -> StreamingQuery:
        """Start a query that updates the target table from a stream of scored paragraphs."""

        def write_batch(updates_df: DataFrame, _: int) -> None:
            self._table(updates_df.sparkSession, target.table).upsert(updates_df)

        return target.start(self.aggregate(predictions), write_batch)

    def read(self, spark: SparkSession, table_path: str) -> DataFrame:
        """Read the report as of the last completed batch."""
        return self._table(spark, table_path).read()

    def _table(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(spark, path, self.schema, (self.key,))


def _aggregate_deduplicated_votes(predictions: DataFrame) -> DataFrame:
    """Deduplicate high-confidence predictions and aggregate their votes by issue.

    Duplicates can arrive at any time, so each row's digest is kept in state indefinitely.
    """
    votes_df = confident(predictions).select(
        "issue", "prediction", "max_prob", _row_digest(predictions).alias("digest")
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    # Streaming dropDuplicates shuffles all duplicates of a row to one task, so deduplicate each
    # Arrow batch first to limit skew.
    return issue_votes(
        votes_df.mapInArrow(deduplicate_batches, votes_df.schema).dropDuplicates()
    )


def _row_digest(df: DataFrame) -> Column:
    # Adding zero normalizes -0.0 to 0.0. The default JSON timestamp format would drop microseconds.
    values = [
        F.col(name) + 0.0 if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
    ]
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return text_digest(F.to_json(F.struct(*values), json_options))


def _aggregate_series_standings(predictions: DataFrame) -> DataFrame:
    return with_side_probability(
        series_exemplars(predictions, details=("issue", "para_pos"))
    )


ISSUE_VOTES = StreamingReport(_aggregate_deduplicated_votes, schemas.VOTES, "issue")
SERIES_STANDINGS = StreamingReport(
    _aggregate_series_standings, schemas.SERIES_STANDINGS, "series"
)
DAILY_ACCURACY = StreamingReport(daily_accuracy, schemas.DAILY_ACCURACY, "scored_on")
