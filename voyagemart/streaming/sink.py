"""Exactly-once publishing of a stream's batches into a table store."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voyagemart.jobs.load import Load, loading
from voyagemart.jobs.maintenance import compact_recent_folders
from voyagemart.sources.store import TableStore

log = logging.getLogger(__name__)

_stream_start_lock = threading.Lock()

BatchWriter = Callable[[Load, DataFrame], None]


def publish_batch(
    store: TableStore,
    stream_name: str,
    write_batch: BatchWriter,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Atomically publish the output of ``write_batch`` with the batch id, unless the batch is already committed."""
    snapshot = store.current()
    # Only the latest batch is ever redelivered. Skipping an earlier batch id would lose its rows.
    if snapshot.has_batch(stream_name, batch_id + 1):
        raise RuntimeError(
            f"the saved progress of the stream {stream_name} is behind what {store.root} has published"
        )
    if snapshot.has_batch(stream_name, batch_id):
        log.info("%s: batch %d was published before", stream_name, batch_id)
        # Spark commits streaming state only when the batch is evaluated.
        batch_df.write.format("noop").mode("append").save()
        return
    with loading(store, f"{stream_name}, batch {batch_id}") as load:
        write_batch(load, batch_df)
        compact_recent_folders(load)
        load.draft.mark_batch(stream_name, batch_id)


def publish_stream(
    stream: DataFrame,
    store: TableStore,
    stream_name: str,
    write_batch: BatchWriter,
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that publishes each batch of ``stream`` as one version of ``store``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as
    '5 minutes'. Its checkpoint is stored under the store's root, with the batch ids that it must match.
    ``settings`` apply only to this query.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{stream_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(
            lambda batch_df, batch_id: publish_batch(
                store, stream_name, write_batch, batch_df, batch_id
            )
        )
    )
    with _stream_start_lock, _override_settings(stream.sparkSession, settings or {}):
        return writer.start()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
