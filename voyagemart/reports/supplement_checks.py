"""Pre-load validation of a supplement against the ERP's dimension members."""

from pyspark.sql import DataFrame

from voyagemart.functions.dates import calendar_parts
from voyagemart.functions.sql import literal, stack, union_all
from voyagemart.operators import integrity
from voyagemart.plans.erp import Erp
from voyagemart.plans.supplement import filter_statements_by_dimension, with_member_id
from voyagemart.schema import DATE, DIMENSIONS, FACT, STAR_TABLES


def find_key_conflicts(erp: Erp, members_df: DataFrame) -> DataFrame:
    """Find dimension keys that would be null or duplicated if all member statements were applied without validation."""
    return integrity.find_primary_key_violations(
        _union_member_ids(erp, members_df),
        "any(instrucao IS NULL) AS in_erp",
        "min(instrucao) AS first_instrucao",
    )


def count_orphan_facts(
    erp: Erp, members_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Count fact statements per dimension whose foreign key is null or matches no ERP or supplement member."""
    return integrity.build_foreign_key_report(
        facts_df, _union_member_ids(erp, members_df), DIMENSIONS, "receitataxas"
    )


def count_limit_violations(
    erp: Erp, members_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Count values that exceed the warehouse's column limits, per ``source`` and constrained column."""
    constrained_dimensions = tuple(
        dimension
        for dimension in DIMENSIONS
        if integrity.build_limit_conditions(dimension)
    )
    tables_by_source = {
        "erp": {
            **erp.dimensions(constrained_dimensions),
            FACT.name: erp.facts(*FACT.amounts),
        },
        "supplement": {
            **{
                dimension.name: filter_statements_by_dimension(members_df, dimension)
                for dimension in constrained_dimensions
            },
            FACT.name: facts_df,
        },
    }
    return union_all(
        integrity.build_column_limit_report(tables, STAR_TABLES).selectExpr(
            f"{literal(source)} AS source", "*"
        )
        for source, tables in tables_by_source.items()
    )


def find_calendar_errors(members_df: DataFrame) -> DataFrame:
    """Find calendar fields in date statements that do not match the date. For a null date, report only the date."""
    field_checks = [
        (literal(name), name, expected_expr)
        for name, expected_expr in calendar_parts("datacompleta").items()
    ]
    unpivot_expr = stack(
        ["field", "stored_value", "right_value"],
        [*field_checks, ("'datacompleta'", "NULL", "NULL")],
    )
    return (
        filter_statements_by_dimension(members_df, DATE)
        .selectExpr("instrucao", "idtempo", "datacompleta", unpivot_expr)
        .filter(
            "IF(datacompleta IS NULL, field = 'datacompleta', NOT stored_value <=> right_value)"
        )
        .selectExpr("instrucao", "field", "idtempo", "stored_value", "right_value")
    )


def _union_member_ids(erp: Erp, members_df: DataFrame) -> DataFrame:
    supplement_ids_df = (
        with_member_id(members_df)
        .filter("dimension IS NOT NULL")
        .selectExpr("dimension", "member_id", "instrucao")
    )
    return union_all(
        [integrity.collect_member_ids(erp.dimensions(), DIMENSIONS), supplement_ids_df]
    )
