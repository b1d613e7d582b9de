"""Streaming jobs for the history feed. None uses a watermark, because late records must never be dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voyagemart.functions.sql import as_json, exprs, union_all
from voyagemart.jobs.history import load_history
from voyagemart.jobs.load import Load
from voyagemart.operators.upsert import merge_totals, get_earliest_per_key
from voyagemart.reports.revenue import MONTH_AND_COUNTRY, aggregate_monthly_feed_revenue
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.concurrency import run_concurrently
from voyagemart.schema import Table
from voyagemart.sources.inputs import FEED, FEED_FIELDS
from voyagemart.sources.store import Snapshot, TableStore
from voyagemart.streaming.sink import publish_stream
from voyagemart.streaming.state import get_large_state_settings, aggregate_stream_by_key

MONTHLY_REVENUE = Table(
    "monthly_revenue",
    {
        "ano": "int",
        "mes": "int",
        "pais": "string",
        "revenue": "decimal(28,2)",
        "voyages": "bigint",
    },
)

DEDUPLICATED_FEED = FEED.extended(fingerprint="binary")
# Each batch that contains a duplicate of a record appends a row for it. The row with the highest count is current.
DUPLICATES = Table(
    "repeats",
    {
        "fingerprint": "binary",
        "first_linha": "bigint",
        "last_linha": "bigint",
        "copies": "bigint",
    },
)


def ingest_stream(
    feed: DataFrame,
    mart: TableStore,
    rules: LoadRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Run the history load on each batch, publishing its dimension members, facts and rejected records atomically."""
    return publish_stream(
        feed,
        mart,
        "history",
        lambda load, batch_df: load_history(load, batch_df, rules),
        every,
    )


def track_monthly_revenue(
    feed: DataFrame,
    store: TableStore,
    rules: LoadRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Add each batch to the totals in ``MONTHLY_REVENUE``. The stored totals are the only state."""

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        totals = merge_totals(
            load.draft.read(MONTHLY_REVENUE),
            aggregate_monthly_feed_revenue(batch_df, rules),
            MONTH_AND_COUNTRY,
        )
        load.draft.replace(MONTHLY_REVENUE, totals)

    return publish_stream(feed, store, MONTHLY_REVENUE.name, merge_batch, every)


def deduplicate_stream(
    feed: DataFrame,
    store: TableStore,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each distinct record to ``DEDUPLICATED_FEED`` once, regardless of how late its duplicates arrive.

    Records are duplicates if all sixteen fields match, treating null as an empty string. Streaming state
    holds one entry per SHA-256 of those fields, so the cost of a batch is independent of the feed's size.
    """
    fingerprint_expr = f"unhex(sha2({as_json(FEED_FIELDS)}, 256)) AS fingerprint"
    records = feed.fillna("", list(FEED_FIELDS)).selectExpr("*", fingerprint_expr)
    counts = aggregate_stream_by_key(
        records,
        ["fingerprint"],
        "min(linha) AS first_linha",
        "max(linha) AS last_linha",
        "count(*) AS copies",
    )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        staged = load.staging.keep(batch_df)
        deduplicated = get_earliest_per_key(
            DEDUPLICATED_FEED.conform(staged.filter("copies IS NULL")),
            ["fingerprint"],
            ["linha"],
        )
        new_records = deduplicated.join(
            staged.filter("is_new").selectExpr("fingerprint"), "fingerprint"
        )
        run_concurrently(
            load.spark,
            lambda: load.draft.append(DEDUPLICATED_FEED, new_records),
            lambda: load.draft.append(DUPLICATES, staged.filter("copies > 1")),
        )

    # Union the records with their counts to keep record payloads out of the state store.
    combined = union_all([records, counts])
    return publish_stream(
        combined,
        store,
        "deduplication",
        write_batch,
        every,
        get_large_state_settings(store.spark, state_partitions),
    )


def get_records_with_duplicate_counts(snapshot: Snapshot) -> DataFrame:
    """Return the deduplicated records with their current ``first_linha``, ``last_linha`` and ``copies``."""
    duplicate_counts = (
        snapshot.read(DUPLICATES)
        .groupBy("fingerprint")
        .agg(
            *exprs(
                "min(first_linha) AS first_linha",
                "max(last_linha) AS last_linha",
                "max(copies) AS copies",
            )
        )
    )
    return (
        snapshot.read(DEDUPLICATED_FEED)
        .join(duplicate_counts, "fingerprint", "left")
        .selectExpr(
            "coalesce(first_linha, linha) AS first_linha",
            "coalesce(last_linha, linha) AS last_linha",
            "coalesce(copies, 1) AS copies",
            *FEED_FIELDS,
        )
    )
