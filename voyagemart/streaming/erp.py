"""Streaming jobs for ERP changes: ship extracts, and fee and container bookings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voyagemart.functions.amounts import sum_in_cents, usd_to_eur
from voyagemart.functions.sql import exprs, union_all
from voyagemart.jobs.dimensions import get_latest_ships
from voyagemart.jobs.load import Load
from voyagemart.operators.upsert import get_latest_per_key
from voyagemart.plans.erp import Erp
from voyagemart.schema import MEASURES, SHIP, Table
from voyagemart.sources.inputs import EXTRACT_ORDER_COLUMNS
from voyagemart.sources.store import Snapshot, TableStore
from voyagemart.streaming.sink import publish_stream
from voyagemart.streaming.state import get_large_state_settings, aggregate_stream_by_key

# The ship dimension plus the date and sequence of the extract that last updated each member, null if none.
TRACKED_SHIPS = SHIP.extended(dataextracao="date", sequencia="bigint")

# Partial sums per voyage. Fees are stored in USD so that revenue is rounded once rather than per batch.
BOOKINGS = Table(
    "voyage_bookings",
    {
        "idviagem": "bigint",
        "fee_usd": "decimal(18,2)",
        "numcontentores": "bigint",
        "teutotal": "decimal(18,2)",
    },
)


def track_ships(
    extracts: DataFrame, mart: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch of ship extracts into the dimension. A late or resent extract never overwrites a newer one."""

    def upsert_batch(load: Load, batch_df: DataFrame) -> None:
        # Materialize for size statistics, so a small batch is broadcast and unaffected ships are not shuffled.
        updates = load.staging.keep(get_latest_ships(batch_df))
        existing = load.draft.read(TRACKED_SHIPS)
        update_keys = updates.select(SHIP.key)
        versions = existing.join(update_keys, SHIP.key, "left_semi").unionByName(
            updates
        )
        latest = get_latest_per_key(versions, [SHIP.key], EXTRACT_ORDER_COLUMNS)
        load.draft.replace(
            TRACKED_SHIPS,
            existing.join(update_keys, SHIP.key, "left_anti").unionByName(latest),
        )

    return publish_stream(extracts, mart, "ship_extracts", upsert_batch, every)


def track_bookings(
    fees: DataFrame,
    containers: DataFrame,
    store: TableStore,
    every: str | None = None,
    state_partitions: int | None = None,
    merge_after: int = 32,
) -> StreamingQuery:
    """Incrementally update ``BOOKINGS`` for all voyages, since bookings arrive before a voyage is completed.

    Streaming state is keyed by voyage and container, which avoids skew from voyages with many
    containers. Each batch appends only its own partial sums, and every ``merge_after`` batches
    the table is compacted to one row per voyage.
    """
    fees, containers = (
        df.filter("viagem_idviagem IS NOT NULL") for df in (fees, containers)
    )
    voyage_id_expr = "viagem_idviagem AS idviagem"
    new_containers = aggregate_stream_by_key(
        containers, ["viagem_idviagem", "idcontentor"]
    ).filter("is_new")
    bookings = union_all(
        [
            fees.selectExpr(voyage_id_expr, "valor AS fee_usd"),
            containers.selectExpr(voyage_id_expr, "pesocontentor AS teutotal"),
            new_containers.selectExpr(voyage_id_expr, "1L AS numcontentores"),
        ]
    )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        if len(load.draft.stored(BOOKINGS).folders) < merge_after:
            load.draft.append(BOOKINGS, _aggregate_by_voyage(batch_df))
        else:
            load.draft.replace(
                BOOKINGS,
                _aggregate_by_voyage(batch_df.unionByName(load.draft.read(BOOKINGS))),
            )

    return publish_stream(
        bookings,
        store,
        BOOKINGS.name,
        write_batch,
        every,
        get_large_state_settings(store.spark, state_partitions),
    )


def compute_booked_measures(erp: Erp, snapshot: Snapshot) -> DataFrame:
    """Compute each fact's revenue, container count and weight from the bookings to date."""
    return (
        erp.facts("idviagem")
        .join(_aggregate_by_voyage(snapshot.read(BOOKINGS)), "idviagem", "left")
        .selectExpr(
            "idviagem",
            f"CAST({usd_to_eur('fee_usd', erp.rules.eur_per_usd)} AS {MEASURES['receitataxas']}) AS receitataxas",
            "coalesce(numcontentores, 0) AS numcontentores",
            "coalesce(teutotal, 0) AS teutotal",
        )
    )


def _aggregate_by_voyage(bookings: DataFrame) -> DataFrame:
    sum_exprs = (
        f"{sum_in_cents(column)} AS {column}" for column in ("fee_usd", "teutotal")
    )
    return bookings.groupBy("idviagem").agg(
        *exprs("sum(numcontentores) AS numcontentores", *sum_exprs)
    )
