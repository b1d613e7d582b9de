"""Track the keys seen by a stream in state that never expires."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voyagemart.functions.sql import exprs

# RocksDB keeps state on executor disks instead of the JVM heap, and checkpoints only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def aggregate_stream_by_key(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return one row per key in each batch, with cumulative ``aggregates`` and an ``is_new`` flag for first-seen keys.

    A streaming ``dropDuplicates`` would send every row of a hot key to one task. An aggregation
    combines the duplicates before the shuffle.
    """
    # In a stream, current_timestamp() is fixed per batch and stays the same when the batch is retried.
    timestamped = stream.selectExpr("*", "current_timestamp() AS _batch_time")
    return timestamped.groupBy(*key_columns).agg(
        *exprs("min(_batch_time) = max(_batch_time) AS is_new", *aggregates)
    )


def get_large_state_settings(
    spark: SparkSession, num_partitions: int | None
) -> dict[str, str]:
    """Return settings for a stream with unbounded state, omitting state store options already set on the session.

    The number of state partitions is fixed when a stream first starts. Without ``num_partitions``, it
    defaults to the session's number of shuffle partitions.
    """
    settings = {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return (
        {**settings, "spark.sql.shuffle.partitions": str(num_partitions)}
        if num_partitions
        else settings
    )
