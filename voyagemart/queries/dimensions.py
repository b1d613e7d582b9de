"""Key statistics and upserts for already populated dimensions."""

from pyspark.sql import DataFrame, SparkSession

from voyagemart.jobs.dimensions import (
    with_audit_columns,
    get_latest_ships,
    upsert_dimensions,
    build_upsert_report,
)
from voyagemart.operators.members import compute_key_stats
from voyagemart.plans.supplement import deduplicate_members
from voyagemart.queries.workspace import create_mart_with_dimensions, open_erp
from voyagemart.schema import DIMENSIONS, SHIP, SKIPPER
from voyagemart.sources.inputs import MEMBER_STATEMENTS, SHIP_EXTRACTS


def dimension_key_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ERP dimension's row count, distinct natural key count and maximum id before an incremental load."""
    return compute_key_stats(open_erp(spark, data_dir).dimensions(), DIMENSIONS)


def ship_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a mart with the ERP ships, upsert each ship's latest extract, and return the result."""
    erp = open_erp(spark, data_dir)
    mart = create_mart_with_dimensions(spark, {SHIP.name: erp.members(SHIP)})
    merged = upsert_dimensions(
        mart, {SHIP.name: get_latest_ships(erp.tables[SHIP_EXTRACTS.name])}
    )
    return merged.read(with_audit_columns(SHIP)).drop("changed")


def skipper_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a mart with the supplement's skippers, upsert the ERP skippers, and return the result.

    Existing ``sexo`` values are preserved.
    """
    erp = open_erp(spark, data_dir)
    mart = create_mart_with_dimensions(
        spark,
        {
            SKIPPER.name: deduplicate_members(
                erp.tables[MEMBER_STATEMENTS.name], SKIPPER
            )
        },
    )
    merged = upsert_dimensions(mart, {SKIPPER.name: erp.members(SKIPPER)})
    return merged.read(with_audit_columns(SKIPPER)).drop("changed")


def dimensions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a mart with the supplement's members, upsert all six ERP dimensions at once, and return the row counts."""
    erp = open_erp(spark, data_dir)
    statements = erp.tables[MEMBER_STATEMENTS.name]
    mart = create_mart_with_dimensions(
        spark,
        {
            dimension.name: deduplicate_members(statements, dimension)
            for dimension in DIMENSIONS
        },
    )
    return build_upsert_report(upsert_dimensions(mart, erp.dimensions()))
