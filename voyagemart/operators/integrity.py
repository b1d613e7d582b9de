"""Queries that check star schema constraints, since Parquet does not enforce them."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from voyagemart.functions.amounts import amount_total, count_total
from voyagemart.functions.sql import exprs, create_labels_df, literal, stack, union_all
from voyagemart.schema import AMOUNT_LIMIT, Dimension, Table, Tables


def collect_member_ids(
    tables: Tables, dimensions: Sequence[Dimension], *extra_exprs: str
) -> DataFrame:
    """Return the ``dimension`` and ``member_id`` of every member, plus any ``extra_exprs``."""
    return union_all(
        tables[dimension.name].selectExpr(
            f"{literal(dimension.name)} AS dimension",
            f"{dimension.key} AS member_id",
            *extra_exprs,
        )
        for dimension in dimensions
    )


def unpivot_foreign_keys(
    facts: DataFrame, dimensions: Sequence[Dimension], *extra_exprs: str
) -> DataFrame:
    """Unpivot each fact's foreign keys into rows of ``dimension`` and ``member_id``, plus any ``extra_exprs``."""
    foreign_keys = (
        (literal(dimension.name), dimension.foreign_key) for dimension in dimensions
    )
    return facts.selectExpr(
        stack(["dimension", "member_id"], foreign_keys), *extra_exprs
    )


def find_primary_key_violations(member_ids: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return the null and duplicate keys in the output of ``collect_member_ids``, plus any ``extra_aggs``."""
    problem_sql = "IF(member_id IS NULL, 'null_key', 'duplicate_key') AS problem"
    return (
        member_ids.groupBy("dimension", "member_id")
        .agg(*exprs(problem_sql, "count(*) AS occurrences", *extra_aggs))
        .filter("member_id IS NULL OR occurrences > 1")
    )


def build_foreign_key_report(
    facts: DataFrame,
    member_ids: DataFrame,
    dimensions: Sequence[Dimension],
    revenue_sql: str,
) -> DataFrame:
    """Per dimension, count facts whose key is null or missing from ``member_ids``, and sum the orphans' revenue.

    Facts and members are unioned and aggregated once instead of joined per dimension, so hot keys are
    partially aggregated before the shuffle and duplicate member keys cannot fan out a fact.
    """
    fact_keys = unpivot_foreign_keys(
        facts, dimensions, "1 AS facts", f"{revenue_sql} AS revenue"
    )
    dimension_labels = create_labels_df(
        facts.sparkSession,
        ["dimension"],
        [[dimension.name] for dimension in dimensions],
    )
    key_stats = (
        union_all(
            [
                fact_keys,
                member_ids.selectExpr("dimension", "member_id", "1 AS members"),
                dimension_labels,
            ]
        )
        .groupBy("dimension", "member_id")
        .agg(
            *exprs(
                "count(facts) AS facts",
                "sum(revenue) AS revenue",
                "member_id IS NOT NULL AND count(members) = 0 AS orphan",
            )
        )
    )
    return key_stats.groupBy("dimension").agg(
        *exprs(
            f"{count_total('IF(member_id IS NULL, facts, 0)')} AS null_keys",
            f"{count_total('IF(orphan, facts, 0)')} AS orphan_facts",
            "count_if(orphan) AS orphan_keys",
            f"{amount_total('IF(orphan, revenue, 0)')} AS orphan_revenue",
        )
    )


def with_missing_members(
    facts: DataFrame, tables: Tables, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add ``missing_members``: the dimensions with no match for a fact's key. Dimension keys must be unique."""
    joined = facts
    for dimension in dimensions:
        dimension_keys = tables[dimension.name].selectExpr(
            f"{dimension.key} AS {dimension.foreign_key}", dimension.key
        )
        joined = joined.join(dimension_keys, dimension.foreign_key, "left")
    missing_sql = ", ".join(
        f"IF({dimension.key} IS NULL, {literal(dimension.name)}, NULL)"
        for dimension in dimensions
    )
    return joined.selectExpr(
        *facts.columns, f"array_compact(array({missing_sql})) AS missing_members"
    )


def with_orphan_count(
    facts: DataFrame, tables: Tables, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add ``orphan_keys``: the number of a fact's foreign keys with no matching member."""
    checked = with_missing_members(facts, tables, dimensions)
    return checked.selectExpr(*facts.columns, "size(missing_members) AS orphan_keys")


def find_unused_members(
    member_ids: DataFrame, facts: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the rows from ``collect_member_ids`` that no fact references."""
    referenced_keys = unpivot_foreign_keys(facts, dimensions, "true AS used").distinct()
    # Spark would push an anti join into each dimension's branch of ``member_ids`` and scan the facts once per branch.
    return (
        member_ids.join(referenced_keys, ["dimension", "member_id"], "left")
        .filter("used IS NULL")
        .drop("used")
    )


def build_limit_conditions(table: Table) -> dict[str, str]:
    """Map each constrained column to a SQL predicate that is true when its value is too long or too large."""
    return {
        **{
            column: f"length({column}) > {limit}"
            for column, limit in table.text_limits.items()
        },
        **{column: f"abs({column}) >= {AMOUNT_LIMIT}" for column in table.amounts},
    }


def exceeds_limits_sql(table: Table, columns: Collection[str] | None = None) -> str:
    """Build a non-nullable predicate that is true when any column (or any of ``columns``) violates its limit."""
    conditions = [
        condition
        for column, condition in build_limit_conditions(table).items()
        if columns is None or column in columns
    ]
    return f"coalesce({' OR '.join(conditions)}, false)" if conditions else "false"


def build_column_limit_report(tables: Tables, specs: Sequence[Table]) -> DataFrame:
    """Report each constrained column's non-null count (``checked``), ``violations`` and max length (``longest``)."""

    def unpivot_checks(table: Table) -> DataFrame:
        length_exprs = {column: f"length({column})" for column in table.text_limits}
        stack_rows = (
            (
                literal(column),
                f"{column} IS NOT NULL",
                condition,
                length_exprs.get(column, "int(NULL)"),
            )
            for column, condition in build_limit_conditions(table).items()
        )
        return tables[table.name].selectExpr(
            stack(["column_name", "filled", "violates", "width"], stack_rows)
        )

    checks = union_all(
        unpivot_checks(table) for table in specs if build_limit_conditions(table)
    )
    columns = [[column] for table in specs for column in build_limit_conditions(table)]
    return (
        union_all(
            [checks, create_labels_df(checks.sparkSession, ["column_name"], columns)]
        )
        .groupBy("column_name")
        .agg(
            *exprs(
                "count_if(filled) AS checked",
                "count_if(violates) AS violations",
                "max(width) AS longest",
            )
        )
    )
