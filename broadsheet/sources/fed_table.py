"""A table maintained from a change data capture (CDC) feed of upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.feeds import WITHDRAW, FeedSpec
from broadsheet.sources.keyed_table import KeyedTable


class CdcTable:
    """A CDC target table (the archive or catalog) that tracks the last message applied per key.

    Withdrawals are stored as tombstones, so a late-arriving message in any merge can neither
    overwrite a newer one nor restore a deleted row.
    """

    def __init__(self, spark: SparkSession, path: str, feed: FeedSpec) -> None:
        self._feed = feed
        self._table = KeyedTable(spark, path, feed.schema, feed.keys)

    def store(self, snapshot: DataFrame) -> None:
        """Overwrite the table with an initial snapshot, filling missing feed columns with null."""
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self._feed.schema
            if field.name not in snapshot.columns
        }
        self._table.replace(snapshot.withColumns(missing_columns))

    def merge(self, messages: DataFrame) -> None:
        """Apply validated messages. Only changed keys are written, so this may be a no-op."""
        applied_messages = self._table.read().where(
            F.col(self._feed.message_id).isNotNull()
        )
        self._table.upsert(self._feed.newer(messages, applied_messages))

    def read(self, filter_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, excluding tombstones. Feed metadata is null for snapshot rows."""
        return self._table.read(filter_keys).where(~F.col("kind").eqNullSafe(WITHDRAW))
