"""Read a landing directory as a stream and process its micro-batches with `foreachBatch`."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from broadsheet.files import list_names
from broadsheet.sources.parquet import write_table

# State grows with the archive, so it is kept on disk rather than on the executors' heaps.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """The output table, checkpoint location and trigger of a streaming job.

    Attributes:
        table: The path of the output table.
        progress: The checkpoint location for offsets and state. Must not change across restarts.
        interval: The trigger interval, such as "5 minutes". If unset, the job processes all
            available files and then stops.
    """

    table: str
    progress: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each batch's new or updated rows and its ID.

        The last batch may be replayed after a restart, so `write_batch` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        with _temporary_conf_defaults(
            stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF
        ):
            return writer.start(checkpointLocation=self.progress)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch to the table. A replayed batch overwrites its own partition."""
        write_table(batch_df, f"{self.table}/batch_no={batch_id}")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or its subdirectories."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def read_appended_batches(
    spark: SparkSession, table_path: str, schema: StructType
) -> DataFrame:
    """Read all batches appended to a table, or return an empty DataFrame if there are none yet."""
    paths = [table_path] if list_names(spark, table_path) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
