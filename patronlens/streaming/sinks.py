"""Start streaming queries that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronlens.sources.batch_tables import AppendTable, KeyedTable

# State is unbounded without a watermark, so store it in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    table: AppendTable | KeyedTable,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to `write_batch`, which must write to `table` last."""

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # Replay of a committed batch. Spark only commits state if the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        write_batch_idempotently
    )
    return _start_query(stream_df.sparkSession, writer, table.location, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, location: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint in the table directory, so both share a lifecycle."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{location}/_checkpoint").trigger(
        **trigger
    )

    # A query copies the session config at startup. Values set by the caller take precedence.
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
