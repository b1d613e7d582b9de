"""Load the history feed into the mart."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation

from voyagemart.functions.sql import as_json, exprs
from voyagemart.jobs.load import Load, loading
from voyagemart.plans import history
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.concurrency import run_concurrently
from voyagemart.schema import Dimension, Table
from voyagemart.sources.history_files import read_history_files
from voyagemart.sources.inputs import FEED, FEED_FIELDS
from voyagemart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

# Stored alongside the star schema: the validation result for each file loaded in all-or-nothing mode.
FILE_VALIDATION_RESULTS = Table(
    "history_file_verdicts",
    {
        "ficheiro": "string",
        "port_rows": "bigint",
        "bad_rows": "bigint",
        "wide_rows": "bigint",
        "published": "boolean",
        "load_number": "int",
    },
)
# One entry per file read from a folder. The status covers only the header, so row validation can still reject the file.
FILE_INGESTION_LOG = Table(
    "history_file_receipts",
    {
        "ficheiro": "string",
        "status": "string",
        "missing": "array<string>",
        "records": "bigint",
        "load_number": "int",
    },
)


def load_history(
    load: Load,
    feed_df: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    whole_files: bool = False,
) -> None:
    """Append the feed's new dimension members, then one fact per accepted row.

    Existing members are never updated and facts are never deduplicated. Rows with an invalid age,
    capacity or arrival are quarantined. With ``whole_files``, an invalid age, an invalid capacity or
    text over the length limit rejects the entire file.
    """
    validate_files = whole_files or rules.legacy
    metrics = Observation()
    # Rows for other destination ports are only needed for file-level validation.
    typed_df = history.validate_feed(
        feed_df if validate_files else feed_df.filter(history.bound_for_port(rules)),
        rules,
    )
    validated_df = load.staging.keep(
        history.with_rejection_reason(typed_df, whole_files).observe(
            metrics, *exprs("count(*) AS rows")
        )
    )
    candidates_df = (
        _drop_rejected_files(load, validated_df, whole_files)
        if validate_files
        else validated_df
    )
    _, placeholders, *members = run_concurrently(
        load.spark,
        partial(quarantine_history, load, validated_df),
        partial(_add_placeholder_members, load),
        *(
            partial(
                _append_missing_members,
                load,
                candidates_df,
                metrics.get["rows"],
                dim,
                rules,
            )
            for dim in history.FEED_DIMENSIONS
        ),
    )
    load.reached("history_members")
    load.load_facts(history.history_facts(candidates_df, members, placeholders.ids))
    load.reached("history_facts")


def quarantine_history(load: Load, rows: DataFrame) -> None:
    """Quarantine the feed rows that have a rejection ``reason``, along with their raw ``record``."""
    rejected_df = rows.filter("reason IS NOT NULL")
    load.quarantine(
        rejected_df,
        "history",
        source_id="linha",
        file="ficheiro",
        reason="reason",
        record="record",
    )


def ingest_history(
    mart: TableStore,
    feed_df: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    whole_files: bool = False,
) -> Snapshot:
    """Run ``load_history`` on the stored mart and publish its members and facts atomically."""
    with loading(mart, "history load") as load:
        load_history(load, feed_df, rules, whole_files)
    return mart.current()


def receive_history_files(load: Load, folder: str) -> DataFrame:
    """Read a folder of history files into a feed DataFrame, numbered in file and line order.

    Every entry in the folder is logged as 'loaded', 'missing_column' or 'not_read'. A file missing a required
    column is quarantined in full, while a record with an unclosed quote is quarantined individually.
    """
    source_files = read_history_files(load.spark, folder, load.staging.keep)
    records_df = source_files.as_feed(load.staging.keep)
    counts_df = source_files.records.groupBy("ficheiro").agg(
        *exprs("count(*) AS records")
    )
    ingestion_log_df = load.staging.keep(
        source_files.files.join(counts_df, "ficheiro", "left").selectExpr(
            "ficheiro",
            "IF(was_read, IF(size(missing) > 0, 'missing_column', 'loaded'), 'not_read') AS status",
            "missing",
            "coalesce(records, 0) AS records",
        )
    )
    validated_df = records_df.join(ingestion_log_df, "ficheiro").selectExpr(
        *FEED.columns,
        "CASE WHEN status != 'loaded' THEN status WHEN unclosed IS NOT NULL THEN 'unclosed_quote' END AS reason",
        f"IF(unclosed IS NULL, {as_json(FEED_FIELDS)}, {as_json(['unclosed AS texto'])}) AS record",
    )
    *_, rejected_counts = run_concurrently(
        load.spark,
        partial(load.draft.append, FILE_INGESTION_LOG, load.stamped(ingestion_log_df)),
        partial(quarantine_history, load, validated_df),
        ingestion_log_df.filter("status != 'loaded'").groupBy("status").count().collect,
    )
    load.draft.notes["history_files_not_loaded"] = dict(rejected_counts)
    if rejected_counts:
        log.warning(
            "history files were not loaded: %s; the table %s names them",
            dict(rejected_counts),
            FILE_INGESTION_LOG.name,
        )
    return validated_df.filter("reason IS NULL").select(*FEED.columns)


def ingest_history_files(
    mart: TableStore,
    folder: str,
    rules: LoadRules = DEFAULT_RULES,
    whole_files: bool = False,
) -> Snapshot:
    """Load a folder of raw history files into the stored mart."""
    with loading(mart, "history file load") as load:
        load_history(load, receive_history_files(load, folder), rules, whole_files)
    return mart.current()


def _drop_rejected_files(
    load: Load, validated_df: DataFrame, check_length: bool
) -> DataFrame:
    results_df = load.staging.keep(
        history.summarize_file_validation(validated_df, check_length)
    )
    rejected_files_df = results_df.filter("NOT published")
    _, rejected_count = run_concurrently(
        load.spark,
        partial(load.draft.append, FILE_VALIDATION_RESULTS, load.stamped(results_df)),
        rejected_files_df.count,
    )
    load.draft.notes["refused_history_files"] = rejected_count
    if rejected_count:
        log.warning(
            "%d history files were refused; see the tables %s and quarantine",
            rejected_count,
            FILE_VALIDATION_RESULTS.name,
        )
    return validated_df.join(rejected_files_df, "ficheiro", "left_anti")


def _append_missing_members(
    load: Load,
    validated_df: DataFrame,
    feed_rows: int,
    dimension: Dimension,
    rules: LoadRules,
) -> history.FeedMembers:
    metadata = load.draft.stored(dimension)
    existing_df = load.draft.read(dimension)
    should_prune = feed_rows < metadata.rows
    members = history.FeedMembers(
        validated_df,
        dimension,
        existing_df,
        metadata.last_id,
        rules,
        load.staging.keep,
        prune=should_prune,
    )
    load.draft.append(dimension, members.new())
    return members


def _add_placeholder_members(load: Load) -> history.Placeholders:
    placeholders = history.Placeholders(load.draft)
    for dimension, member_df in placeholders.new.items():
        load.draft.append(dimension, member_df)
    return placeholders
