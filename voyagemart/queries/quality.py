"""Data quality queries: constraint checks, reconciliation and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession

from voyagemart.operators.integrity import collect_member_ids, find_unused_members
from voyagemart.operators.members import find_shadowed_members
from voyagemart.plans.preview import MartPreview
from voyagemart.queries.workspace import open_erp
from voyagemart.reports import duplicates, reconciliation, supplement_checks
from voyagemart.runtime.scratch import materialize
from voyagemart.schema import COMPANY, DATE, ORIGIN, SHIP, SKIPPER
from voyagemart.sources.inputs import (
    FACT_STATEMENTS,
    FEED,
    MEMBER_STATEMENTS,
    InputFolder,
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate dimension keys that the supplement would introduce."""
    erp = open_erp(spark, data_dir)
    return supplement_checks.find_key_conflicts(erp, erp.tables[MEMBER_STATEMENTS.name])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count supplement facts with null or orphaned foreign keys per dimension, and sum the orphans' revenue."""
    erp = open_erp(spark, data_dir)
    return supplement_checks.count_orphan_facts(
        erp, erp.tables[MEMBER_STATEMENTS.name], erp.tables[FACT_STATEMENTS.name]
    )


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ERP and supplement values that exceed the warehouse's string length or numeric precision limits."""
    erp = open_erp(spark, data_dir)
    return supplement_checks.count_limit_violations(
        erp, erp.tables[MEMBER_STATEMENTS.name], erp.tables[FACT_STATEMENTS.name]
    )


def check_calendar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplement dates whose calendar attributes would assign facts to the wrong period in the cube."""
    return supplement_checks.find_calendar_errors(
        InputFolder(spark, data_dir)[MEMBER_STATEMENTS.name]
    )


def members_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members no fact references after the ERP and history loads. Excludes voyage types, which lack stable ids."""
    dimensions = (DATE, ORIGIN, SHIP, SKIPPER, COMPANY)
    preview = MartPreview(
        InputFolder(spark, data_dir), with_supplement=False, keep=materialize
    )
    member_ids = collect_member_ids(
        preview.dimensions(dimensions), dimensions, "source"
    )
    return find_unused_members(
        member_ids, preview.facts(measures=(), dimensions=dimensions), dimensions
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an ERP load's row counts per table and its excluded voyages by reason."""
    return reconciliation.build_load_audit(open_erp(spark, data_dir))


def fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ERP fees against the mart, breaking down excluded amounts by reason."""
    return reconciliation.reconcile_fees(open_erp(spark, data_dir))


def container_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ERP container weight against the mart and report the weight recorded more than once."""
    return reconciliation.reconcile_containers(open_erp(spark, data_dir))


def fanout_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the legacy join fan-out overstates revenue and weight, per company and year."""
    return reconciliation.compute_fanout_overstatement(open_erp(spark, data_dir))


def history_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded measures per history file that defaulted to 0 because they were empty or unparseable."""
    return reconciliation.count_feed_fallbacks(InputFolder(spark, data_dir)[FEED.name])


def cross_source_duplicate_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history facts that likely duplicate an ERP voyage and are therefore double-counted in the mart."""
    erp = open_erp(spark, data_dir)
    return duplicates.find_cross_source_duplicates(erp, erp.tables[FEED.name])


def erp_duplicate_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ERP facts that duplicate a voyage with a lower id, along with the revenue they add."""
    return duplicates.find_erp_duplicates(open_erp(spark, data_dir))


def shared_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ERP members that history facts can never reference because a higher id has the same natural key."""
    dimensions = (ORIGIN, SHIP, SKIPPER, COMPANY)
    return find_shadowed_members(
        open_erp(spark, data_dir).dimensions(dimensions), dimensions
    )


def skipper_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ERP and feed skipper members that likely represent the same person."""
    preview = MartPreview(InputFolder(spark, data_dir), with_supplement=False)
    return duplicates.resolve_skipper_identities(preview.members(SKIPPER))
