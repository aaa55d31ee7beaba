"""Idempotent streaming sinks for stored tables, so a retried micro-batch is not double-counted."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.ranking import first_per_group
from tillhouse.session import configured, get_shuffle_partitions
from tillhouse.sources.stored import StoredTable

# Set to an interval such as "1 minute" to keep streams running. If unset, they stop after processing available data.
TRIGGER_INTERVAL = "spark.tillhouse.triggerInterval"
# Number of state store partitions for growing state, fixed when a stream first starts. Defaults to the shuffle
# partition count, which is sized for the data volume rather than the currently available executors.
STATE_STORES = "spark.tillhouse.stateStores"

# Unless the session overrides these, use RocksDB so that state can exceed memory, and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def batch_tag(batch_id: int) -> str:
    """Return the load tag that identifies a micro-batch's output."""
    return f"batch-{batch_id}"


def for_each_batch(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    state_stores: int | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``write_batch`` with each micro-batch and its ID, which is stable across retries.

    The checkpoint is stored in the table's folder, so the two are always moved or reset together. Pass a low
    ``state_stores`` for an aggregation in ``update`` or ``complete`` mode whose state is known to stay small.
    """
    spark = stream_df.sparkSession
    interval = spark.conf.get(TRIGGER_INTERVAL, None)
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}/_progress")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(write_batch)
    )
    # A query copies the session configuration at startup, so the overrides are only needed during start().
    with configured(
        spark, {} if output_mode == "append" else _state_settings(spark, state_stores)
    ):
        return writer.start()


def start_append_stream(stream_df: DataFrame, table: StoredTable) -> StreamingQuery:
    """Append every row to the table exactly once."""
    return for_each_batch(
        stream_df,
        table,
        lambda batch_df, batch_id: append_batch(table, batch_df, batch_id),
    )


def append_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently and compact the table's loads to keep per-batch cost stable over time."""
    table.append(batch_df, batch_tag(batch_id))
    # Expire data superseded by earlier batches. Deferring this until now gives readers a one-batch grace period.
    table.expire()
    table.merge_appends()


def overwrite_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Overwrite the table, expiring versions from this run that are older than the one being replaced."""
    table.expire()
    table.replace(batch_df, batch_tag(batch_id))


def start_upsert_stream(
    totals_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    rewrite_every: int = 1,
    state_stores: int | None = None,
    then: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation, recording the batch ID in the ``batch`` column.

    The table is compacted to one row per key every ``rewrite_every`` batches. Other batches only append their
    changes to avoid rewriting a large table; read such a table through :func:`get_latest_records`. Rows hold
    cumulative totals, so retries are safe. The ``then`` callback receives the batch ID after each write.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = updates_df.withColumn("batch", F.lit(batch_id))
        if batch_id % rewrite_every:
            table.append(updates_df)
        else:
            overwrite_batch(
                table,
                get_latest_records(table.read_or_empty().unionByName(updates_df), keys),
                batch_id,
            )
        if then:
            then(batch_id)

    return for_each_batch(totals_df, table, write_batch, "update", state_stores)


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record with the highest ``batch`` for each key."""
    return first_per_group(df, keys, [F.desc("batch")])


def _state_settings(
    spark: SparkSession, num_partitions: int | None
) -> dict[str, object]:
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    num_partitions = (
        num_partitions
        or spark.conf.get(STATE_STORES, None)
        or get_shuffle_partitions(spark)
    )
    return {**settings, "spark.sql.shuffle.partitions": num_partitions}
