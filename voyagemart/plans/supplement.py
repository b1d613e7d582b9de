"""Validate the supplement: external insert statements with preassigned keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs, literal, union_all
from voyagemart.operators.integrity import exceeds_limits_sql, collect_member_ids
from voyagemart.operators.upsert import get_earliest_per_key
from voyagemart.schema import (
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    MEASURES,
    Dimension,
    Tables,
)


def with_member_id(statements: DataFrame) -> DataFrame:
    """Add each member statement's target ``dimension`` (null if unknown) and ``member_id``."""
    known_tables = ", ".join(literal(dimension.name) for dimension in DIMENSIONS)
    member_id_expr = _case_by_table_sql(
        {dimension: dimension.key for dimension in DIMENSIONS}
    )
    return statements.selectExpr(
        "*",
        f"IF(tabela IN ({known_tables}), tabela, NULL) AS dimension",
        f"{member_id_expr} AS member_id",
    )


def validate_member_statements(
    statements: DataFrame, mart: Tables, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add the ``outcome`` each statement would have if all were applied to ``mart`` in order.

    The outcome is the first match among 'unknown_table', 'null_key', 'too_wide', 'duplicate_key' and
    'loaded'. Rejected statements do not reserve ids, so the first valid statement for an unused id is loaded.
    Accepted statements are joined back on statement number, which is unique even when member ids are skewed.
    """
    exceeds_limits = _case_by_table_sql(
        {dimension: exceeds_limits_sql(dimension) for dimension in DIMENSIONS}
    )
    error_expr = f"""
        CASE WHEN dimension IS NULL THEN 'unknown_table'
             WHEN member_id IS NULL THEN 'null_key'
             WHEN {exceeds_limits} THEN 'too_wide' END"""
    validated = with_member_id(statements).selectExpr("*", f"{error_expr} AS defect")
    candidates = validated.filter("defect IS NULL").selectExpr(
        "dimension", "member_id", "instrucao"
    )
    accepted = (
        union_all([candidates, collect_member_ids(mart, dimensions)])
        .groupBy("dimension", "member_id")
        .agg(
            *exprs(
                "min(instrucao) AS instrucao",
                "every(instrucao IS NOT NULL) AS id_was_free",
            )
        )
        .filter("id_was_free")
        .selectExpr("instrucao", "id_was_free")
    )
    return validated.join(accepted, "instrucao", "left").selectExpr(
        "* EXCEPT (defect, id_was_free)",
        "coalesce(defect, IF(id_was_free, 'loaded', 'duplicate_key')) AS outcome",
    )


def filter_statements_by_dimension(
    statements: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the member statements whose target table exactly matches the dimension name."""
    return statements.filter(f"tabela = {literal(dimension.name)}")


def get_loaded_members(validated: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the members that validated statements insert into a dimension."""
    return dimension.conform(
        filter_statements_by_dimension(validated, dimension).filter(
            "outcome = 'loaded'"
        )
    )


def deduplicate_members(statements: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension from the earliest statement for each non-null id, without checking column limits."""
    keyed = filter_statements_by_dimension(statements, dimension).filter(
        f"{dimension.key} IS NOT NULL"
    )
    earliest = get_earliest_per_key(
        keyed.selectExpr(*dimension.columns, "instrucao"),
        [dimension.key],
        ["instrucao"],
    )
    return earliest.drop("instrucao")


def validate_fact_statements(statements: DataFrame) -> DataFrame:
    """Add each fact statement's ``outcome``: 'null_key', 'too_wide' or 'loaded'. Orphan foreign keys are allowed."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in FOREIGN_KEYS)
    outcome = f"CASE WHEN {has_null_key} THEN 'null_key' WHEN {exceeds_limits_sql(FACT)} THEN 'too_wide' ELSE 'loaded' END"
    return statements.selectExpr("*", f"{outcome} AS outcome")


def supplement_facts(validated: DataFrame) -> DataFrame:
    """Build facts from the statements that passed validation, leaving their values unchanged."""
    return validated.filter("outcome = 'loaded'").selectExpr(
        *MEASURES,
        *FOREIGN_KEYS,
        "'supplement' AS source",
        "instrucao AS source_id",
        "string(NULL) AS source_file",
    )


def _case_by_table_sql(expressions: dict[Dimension, str]) -> str:
    cases = " ".join(
        f"WHEN {literal(dimension.name)} THEN {expr}"
        for dimension, expr in expressions.items()
    )
    return f"CASE tabela {cases} END"
