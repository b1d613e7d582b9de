"""Load the supplement into the mart. Rejected statements are quarantined without failing the load."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from voyagemart.functions.sql import as_json
from voyagemart.jobs.load import Load
from voyagemart.plans import supplement
from voyagemart.runtime.concurrency import run_concurrently
from voyagemart.schema import DIMENSIONS, Table
from voyagemart.sources.inputs import FACT_STATEMENTS, MEMBER_STATEMENTS

log = logging.getLogger(__name__)

# Member and fact statements are numbered independently, so they use different source labels in the quarantine table.
MEMBER_REJECTS = "supplement_member"
FACT_REJECTS = "supplement"


def load_supplement_members(load: Load, statements_df: DataFrame) -> None:
    """Append the members from valid statements, preserving their ids. Existing members are never updated."""
    validated_df = load.staging.keep(
        supplement.validate_member_statements(statements_df, load.draft)
    )
    rejected_count, *loaded_counts = run_concurrently(
        load.spark,
        partial(
            _quarantine_rejects, load, validated_df, MEMBER_REJECTS, MEMBER_STATEMENTS
        ),
        *(
            partial(
                load.draft.append, dim, supplement.get_loaded_members(validated_df, dim)
            )
            for dim in DIMENSIONS
        ),
    )
    load.draft.notes["supplement_members"] = {
        "loaded": sum(loaded_counts),
        "rejected": rejected_count,
    }
    log.info(
        "supplement members: %d statements loaded, %d rejected",
        sum(loaded_counts),
        rejected_count,
    )
    load.reached("supplement_members")


def load_supplement_facts(load: Load, statements_df: DataFrame) -> None:
    """Append the facts from valid statements. Facts with unmatched foreign keys are reported but still loaded."""
    validated_df = supplement.validate_fact_statements(statements_df)
    facts_df = supplement.supplement_facts(validated_df)
    _, rejected_count, orphan_counts = run_concurrently(
        load.spark,
        partial(load.load_facts, facts_df),
        partial(_quarantine_rejects, load, validated_df, FACT_REJECTS, FACT_STATEMENTS),
        partial(load.orphans, facts_df),
    )
    load.draft.notes["supplement_facts"] = {
        "rejected": rejected_count,
        "orphans": orphan_counts,
    }
    if any(orphan_counts.values()):
        log.warning(
            "supplement facts without a member, per dimension: %s", orphan_counts
        )
    load.reached("supplement_facts")


def _quarantine_rejects(
    load: Load, validated_df: DataFrame, source: str, input_table: Table
) -> int:
    rejected_df = validated_df.filter("outcome != 'loaded'")
    return load.quarantine(
        rejected_df,
        source,
        source_id="instrucao",
        reason="outcome",
        record=as_json(input_table.columns),
    )
