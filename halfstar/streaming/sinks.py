"""Streaming sinks that write to tables with exactly-once semantics.

The number of state ``partitions`` is fixed when a query first starts, however large its state grows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.session import default_settings, is_local, overridden_settings
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.scratch import materialize, temporary_tables

STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Deduplication retains every event id, so keep state on disk rather than on the heap.
DISK_STATE_SETTINGS = {
    STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# A cluster's core count at first startup does not predict how large the state will grow.
CLUSTER_STATE_PARTITIONS = 1024

_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming ``query`` and a function to ``read`` the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def append_rows(
    rows: DataFrame,
    output: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
    partitions: int | None = None,
) -> StreamingTable:
    """Append to the Parquet table ``<output>/table``, whose metadata log ensures readers see each batch exactly once."""
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", f"{output}/table")
    )
    query = _start_query(rows.sparkSession, writer, output, interval, partitions)
    return StreamingTable(
        query,
        lambda: rows.sparkSession.read.schema(rows.schema).parquet(f"{output}/table"),
    )


def upsert_aggregates(
    aggregates_df: DataFrame,
    table: KeyedTable,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    partitions: int | None = None,
) -> StreamingTable:
    """Apply ``transform`` to the rows of a streaming aggregate updated in each micro-batch, then upsert them.

    The rows are running totals rather than increments, so replaying a batch is idempotent.
    """

    def read() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else transform(table.spark.createDataFrame([], aggregates_df.schema))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            table.upsert(transform(batch_df))

    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamingTable(
        _start_query(
            aggregates_df.sparkSession, writer, table.folder, interval, partitions
        ),
        read,
    )


def upsert_batches(
    rows: DataFrame,
    table: KeyedTable,
    interval: str | None,
    update: Callable[[DataFrame, DataFrame], DataFrame],
    partitions: int | None = None,
) -> StreamingTable:
    """Upsert ``update(batch_df, stored_df)`` into the existing ``table`` for each micro-batch of ``rows``.

    The update runs as a regular batch job, outside the stateful plan, so adaptive query execution can split
    hot keys in its joins. Each upsert records its batch id, and replayed batches are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            # Materialize replayed batches too, because evaluating the batch is what advances the streaming state.
            materialized_df = materialize(batch_df, table.spark)
            if batch_id > table.last_batch():
                table.upsert(update(materialized_df, table.read()), batch=batch_id)

    writer = rows.writeStream.foreachBatch(process_batch)
    return StreamingTable(
        _start_query(rows.sparkSession, writer, table.folder, interval, partitions),
        table.read,
    )


def resolve_state_partitions(spark: SparkSession, partitions: int | None) -> int:
    """Return ``partitions`` if set, else the session setting, else two per core.

    On a cluster, the per-core default is raised to at least ``CLUSTER_STATE_PARTITIONS``.
    """
    core_based_partitions = 2 * spark.sparkContext.defaultParallelism
    default = (
        core_based_partitions
        if is_local(spark)
        else max(core_based_partitions, CLUSTER_STATE_PARTITIONS)
    )
    return int(partitions or spark.conf.get(PARTITIONS_SETTING, None) or default)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str | None,
    partitions: int | None,
) -> StreamingQuery:
    """Start a streaming query, using RocksDB unless the session configures another state store."""
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _query_start_lock:
        state_store_settings = (
            {} if spark.conf.get(STATE_PROVIDER_SETTING, None) else DISK_STATE_SETTINGS
        )
        partition_settings = {
            PARTITIONS_SETTING: str(resolve_state_partitions(spark, partitions))
        }
        with default_settings(spark, state_store_settings), overridden_settings(
            spark, partition_settings
        ):
            return writer.start()
