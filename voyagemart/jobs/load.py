"""Shared load infrastructure: atomic publishing, staging, quarantine and fact loading."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voyagemart.functions.sql import exprs
from voyagemart.operators.integrity import build_foreign_key_report, collect_member_ids
from voyagemart.operators.ordering import with_row_number
from voyagemart.runtime.scratch import Scratch
from voyagemart.schema import DATE, DIMENSIONS, QUARANTINE, SHIP, STORED_FACT
from voyagemart.sources.store import PendingVersion, TableStore

log = logging.getLogger(__name__)

# Cluster facts into blocks of 32 dates, then by ship within each block. Parquet statistics then let
# a single-date query skip the other blocks, and a single-ship query skip most of every block.
FACT_CLUSTERING_KEYS = (
    f"{DATE.foreign_key} div 32",
    SHIP.foreign_key,
    DATE.foreign_key,
)

StepListener = Callable[[str], None]


class LoadFailed(RuntimeError):
    """Raised when a load fails before publishing. ``run_id`` identifies its run record and savepoints."""

    def __init__(self, job: str, run_id: str, cause: Exception):
        super().__init__(f"{job} failed and published nothing (run {run_id}): {cause}")
        self.run_id = run_id


class IntegrityError(ValueError):
    """Raised when data violates a star schema constraint."""


@dataclass(frozen=True)
class Load:
    """Context for a running load: its pending version (``draft``) and a ``staging`` area for intermediate data."""

    draft: PendingVersion
    staging: Scratch
    on_step: StepListener | None = None

    @property
    def spark(self) -> SparkSession:
        return self.draft.spark

    def reached(self, step: str) -> None:
        """Log a completed step and notify the listener, which can abort the load by raising."""
        log.info("run %s: %s written", self.draft.run_id, step)
        if self.on_step:
            self.on_step(step)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add a ``load_number`` column with the version that this load will publish."""
        return df.selectExpr("*", f"{self.draft.version} AS load_number")

    def quarantine(
        self,
        df: DataFrame,
        source: str,
        *,
        source_id: str,
        reason: str,
        record: str,
        file: str = "NULL",
    ) -> int:
        """Append ``df`` to the quarantine table and return its row count. Keyword arguments are SQL expressions."""
        rejected_df = df.selectExpr(
            f"'{source}' AS source",
            f"{source_id} AS source_id",
            f"{file} AS source_file",
            f"{reason} AS reason",
            f"{record} AS record",
        )
        return self.draft.append(QUARANTINE, self.stamped(rejected_df))

    def load_facts(
        self, facts_df: DataFrame, reload: bool = False, in_source_order: bool = True
    ) -> None:
        """Assign consecutive ids and append the facts. With ``reload``, overwrite the table and restart ids at 1.

        Facts are not deduplicated. Ids follow ``source_id`` or, if ``in_source_order`` is false, the
        clustering keys, so that a single shuffle both numbers and clusters the facts.
        """
        clustering_keys = exprs(*FACT_CLUSTERING_KEYS)
        sort_keys = (
            ["source_id"] if in_source_order else [*clustering_keys, "source_id"]
        )
        last_id = 0 if reload else self.draft.stored(STORED_FACT).last_id
        numbered_df = with_row_number(
            facts_df, sort_keys, STORED_FACT.key, last_id, self.staging.keep
        )
        write = self.draft.replace if reload else self.draft.append
        write(
            STORED_FACT,
            self.stamped(numbered_df).sortWithinPartitions(*clustering_keys),
        )

    def orphans(self, facts_df: DataFrame) -> dict[str, int]:
        """Count, per dimension, the facts whose foreign key is null or has no matching member in the draft."""
        report_df = build_foreign_key_report(
            facts_df,
            collect_member_ids(self.draft, DIMENSIONS),
            DIMENSIONS,
            "receitataxas",
        )
        return dict(
            report_df.selectExpr("dimension", "null_keys + orphan_facts").collect()
        )


@contextmanager
def loading(
    store: TableStore,
    job: str,
    empty: bool = False,
    resume: str | None = None,
    on_step: StepListener | None = None,
) -> Iterator[Load]:
    """Publish the block's writes atomically as one version. On error, record the failure and publish nothing.

    The load starts from the current tables, from scratch if ``empty`` is set, or from the last savepoint
    of the run identified by ``resume``. The staging area is dropped on both success and failure.
    """
    resumed_draft = store.resume(resume) if resume else None
    draft = store.begin(empty) if resumed_draft is None else resumed_draft
    draft.notes["job"] = job
    try:
        with Scratch(store.spark, "staging") as staging:
            yield Load(draft, staging, on_step)
        draft.publish()
    except Exception as error:
        failure = LoadFailed(job, draft.run_id, error)
        log.error("%s", failure)
        draft.record_failure(str(error))
        raise failure from error
    log.info(
        "%s published version %d of %s: %s",
        job,
        draft.version,
        store.root,
        draft.row_counts(),
    )
