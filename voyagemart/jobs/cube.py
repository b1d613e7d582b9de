"""Jobs that materialize the cube's summary tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from voyagemart.jobs.load import IntegrityError, loading
from voyagemart.operators.integrity import (
    collect_member_ids,
    find_primary_key_violations,
)
from voyagemart.operators.upsert import merge_totals
from voyagemart.plans import cube
from voyagemart.runtime.concurrency import run_concurrently
from voyagemart.schema import DIMENSIONS, Table, Tables
from voyagemart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

MEMBER_TOTALS = "member_totals"


def process_cube(mart: Tables, summary_store: TableStore) -> Snapshot:
    """Recompute and overwrite the six measures for every member of the thirteen attributes.

    A null or duplicate dimension key fails the job. Facts with a missing member in any dimension are
    excluded from all aggregates, so totals match across attributes. The load notes record the excluded totals.
    """
    with loading(summary_store, "cube processing") as load:
        violation = find_primary_key_violations(
            collect_member_ids(mart, DIMENSIONS)
        ).first()
        if violation:
            raise IntegrityError(
                f"{violation.problem} {violation.member_id} in the dimension {violation.dimension}"
            )
        totals_by_key_df = load.staging.keep(cube.aggregate_by_key(mart))
        totals_df = cube.aggregate_by_attribute(totals_by_key_df, mart)
        _, excluded_totals = run_concurrently(
            load.spark,
            partial(
                load.draft.replace, Table.like(MEMBER_TOTALS, totals_df), totals_df
            ),
            cube.aggregate_incomplete_facts(totals_by_key_df).first,
        )
        load.draft.notes["left_out"] = excluded_totals.asDict()
        if excluded_totals.fact_rows:
            log.warning(
                "%d facts lack a member and are not in the cube",
                excluded_totals.fact_rows,
            )
    return summary_store.current()


def overwrite_summary(summary_store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the named summary table and return the stored result."""
    with loading(summary_store, f"summary {name}") as load:
        load.draft.replace(Table.like(name, df), df)
    return summary_store.current()[name]


def apply_summary_increment(
    summary_store: TableStore,
    name: str,
    increment_df: DataFrame,
    key_columns: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Merge the totals of newly loaded facts into a summary table and return the stored result.

    Batch ids must increase. The id is published with the result, so retries are idempotent.
    """
    table = Table.like(name, increment_df)
    if not summary_store.current().has_batch(name, batch_id):
        with loading(summary_store, f"summary {name}, increment {batch_id}") as load:
            load.draft.replace(
                table.extended(action="string"),
                merge_totals(load.draft.read(table), increment_df, key_columns),
            )
            load.draft.mark_batch(name, batch_id)
    return summary_store.current()[name]
