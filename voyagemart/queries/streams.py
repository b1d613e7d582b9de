"""Queries that replay full tables through the streaming jobs in several batches, restarting between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voyagemart.plans.erp import Erp
from voyagemart.plans.star import MartStar
from voyagemart.queries.workspace import (
    create_mart_with_dimensions,
    create_store,
    open_erp,
)
from voyagemart.schema import SHIP, SKIPPER
from voyagemart.sources.inputs import CONTAINERS, FEED, FEES, SHIP_EXTRACTS, InputFolder
from voyagemart.streaming import erp as erp_streams
from voyagemart.streaming import history as history_streams
from voyagemart.streaming.files import replay_tables


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a mart seeded with the ERP dimensions and return the facts with their dimension labels."""
    erp = open_erp(spark, data_dir)
    mart = create_mart_with_dimensions(spark, erp.dimensions())
    initial_snapshot = mart.current()
    replay_tables(erp.tables, [FEED], partial(history_streams.ingest_stream, mart=mart))
    measures = ("receitataxas", "numcontentores", "teutotal", "numdias")
    labels = ("datacompleta", "nomeporto", "nomebarco", "nomecondutor")
    facts = MartStar(mart.current()).facts(
        "source_id", *measures, *labels, SHIP.foreign_key, SKIPPER.foreign_key
    )
    return facts.selectExpr(
        "source_id AS linha",
        *measures,
        *labels,
        f"{SHIP.foreign_key} > {initial_snapshot.stored(SHIP).last_id} AS new_ship",
        f"{SKIPPER.foreign_key} > {initial_snapshot.stored(SKIPPER).last_id} AS new_skipper",
        SHIP.foreign_key,
        SKIPPER.foreign_key,
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into stored totals per month and origin country, and return them."""
    store = create_store(spark, "monthly-revenue")
    replay_tables(
        InputFolder(spark, data_dir),
        [FEED],
        partial(history_streams.track_monthly_revenue, store=store),
    )
    return store.current().read(history_streams.MONTHLY_REVENUE)


def stream_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed as a stream and return each distinct record with its occurrence count."""
    inputs = InputFolder(spark, data_dir)
    store = create_store(spark, "clean-feed")
    num_partitions = _estimate_state_partitions(spark, inputs.stored_bytes(FEED))
    replay_tables(
        inputs,
        [FEED],
        partial(
            history_streams.deduplicate_stream,
            store=store,
            state_partitions=num_partitions,
        ),
    )
    records = history_streams.get_records_with_duplicate_counts(store.current())
    return records.selectExpr(
        "first_linha", "last_linha", "copies", "nomebarco", "datachegada"
    )


def stream_ship_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed ship extracts into the ship dimension and return the updated dimension."""
    erp = open_erp(spark, data_dir)
    mart = create_mart_with_dimensions(spark, {SHIP.name: erp.members(SHIP)})
    replay_tables(
        erp.tables, [SHIP_EXTRACTS], partial(erp_streams.track_ships, mart=mart)
    )
    return mart.current().read(erp_streams.TRACKED_SHIPS)


def stream_voyage_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fees and containers into stored per-voyage aggregates and return each fact's measures."""
    inputs = InputFolder(spark, data_dir)
    store = create_store(spark, "bookings")
    num_partitions = _estimate_state_partitions(spark, inputs.stored_bytes(CONTAINERS))
    replay_tables(
        inputs,
        [FEES, CONTAINERS],
        partial(
            erp_streams.track_bookings, store=store, state_partitions=num_partitions
        ),
    )
    return erp_streams.compute_booked_measures(Erp(inputs), store.current())


def _estimate_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Use one partition per core or per 128 MB of input, whichever gives more. Each adds fixed overhead per batch."""
    return max(spark.sparkContext.defaultParallelism, input_bytes // 2**27)
