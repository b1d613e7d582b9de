"""OLAP cube queries: six additive measures, aggregated by the attributes of six dimensions.

Queries accept any dimension column as an attribute. ``ATTRIBUTES`` holds the thirteen with member
lists and stored totals. Attributes are independent: month 3 combines March of every year.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from voyagemart.functions.amounts import amount_total, count_total
from voyagemart.functions.sql import exprs, literal, stack, union_all
from voyagemart.operators.integrity import unpivot_foreign_keys, with_orphan_count
from voyagemart.operators.ordering import with_group_row_number
from voyagemart.plans.star import FlatStar, Star
from voyagemart.schema import (
    DATE,
    DIMENSIONS,
    FACT,
    MEASURES,
    ORIGIN,
    Dimension,
    Tables,
)

ATTRIBUTES = {
    dimension: (
        tuple(dimension.columns) if dimension in (DATE, ORIGIN) else (dimension.key,)
    )
    for dimension in DIMENSIONS
}
DIMENSION_COLUMNS = tuple(
    column for dimension in DIMENSIONS for column in dimension.columns
)
TIME_LEVELS = ("ano", "semestre", "mes", "dia")
ORIGIN_LEVELS = ("pais", "nomeporto")

# The sixth measure counts fact rows. Supplement facts supply their own ``contagemviagens``, so the two can differ.
FACT_ROWS = "fact_rows"
CUBE_MEASURES = (*MEASURES, FACT_ROWS)

Filters = Mapping[str, Collection]


def browse(
    star: Star,
    attributes: Sequence[str] = (),
    measures: Sequence[str] = CUBE_MEASURES,
    filters: Filters | None = None,
) -> DataFrame:
    """Sum the measures per combination of ``attributes`` in the facts, or return grand totals if none are given.

    ``filters`` slices the cube to the listed members of each filtered attribute; None matches the null member.
    """
    filters = filters or {}
    _validate_names("attribute", [*attributes, *filters], DIMENSION_COLUMNS)
    _validate_names("measure", measures, CUBE_MEASURES)
    measure_cols = (measure for measure in measures if measure != FACT_ROWS)
    filter_condition = " AND ".join(
        _null_safe_in_sql(attribute, members) for attribute, members in filters.items()
    )
    facts = star.facts(
        *dict.fromkeys([*attributes, *filters, *measure_cols]), where=filter_condition
    )
    return (
        facts.selectExpr("*", f"1 AS {FACT_ROWS}")
        .groupBy(*attributes)
        .agg(*_sum_measures(measures))
    )


def compute_subtotals(
    star: Star,
    attributes: Sequence[str],
    measures: Sequence[str] = CUBE_MEASURES,
    groupings: Sequence[Sequence[str]] | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Sum the measures for each grouping set in ``groupings``, by default every subset of ``attributes``.

    ``all_<attribute>`` distinguishes a subtotal from a null member. Subtotals are rolled up from the
    finest grain, so the facts are aggregated once regardless of the number of grouping sets.
    """
    base_totals = browse(star, attributes, measures, filters)
    grouped = (
        base_totals.cube(*attributes)
        if groupings is None
        else base_totals.groupingSets(groupings, *attributes)
    )
    grouping_flags = exprs(
        *(f"grouping({attribute}) = 1 AS all_{attribute}" for attribute in attributes)
    )
    return grouped.agg(*grouping_flags, *_sum_measures(measures))


def drill_down(
    star: Star,
    levels: Sequence[str],
    measures: Sequence[str] = CUBE_MEASURES,
    filters: Filters | None = None,
) -> DataFrame:
    """Roll up the measures at every ``depth`` of a hierarchy, from 0 (the grand total) to all of ``levels``."""
    depth_sql = f"{len(levels)} - bit_count(grouping_id()) AS depth"
    totals = (
        browse(star, levels, measures, filters)
        .rollup(*levels)
        .agg(*exprs(depth_sql), *_sum_measures(measures))
    )
    return totals.selectExpr("depth", *levels, *measures)


def rank_attribute_members(dimension_tables: Tables) -> DataFrame:
    """Return each ``member`` of each ``attribute`` as a string, with its ``ordinal`` in its data type's sort order."""

    def unpivot_attributes(dimension: Dimension) -> DataFrame:
        sort_key_templates = {"string": "bigint(NULL)", "date": "bigint(unix_date({}))"}
        stack_rows = (
            (
                literal(name),
                sort_key_templates.get(dimension.columns[name], "bigint({})").format(
                    name
                ),
                f"string({name})",
            )
            for name in ATTRIBUTES[dimension]
        )
        return dimension_tables[dimension.name].selectExpr(
            stack(["attribute", "number", "member"], stack_rows)
        )

    members = union_all(map(unpivot_attributes, DIMENSIONS)).distinct()
    ranked = with_group_row_number(
        members, "attribute", ["number", "member"], "ordinal"
    )
    return ranked.selectExpr("attribute", "ordinal", "member")


def aggregate_by_key(mart: Tables) -> DataFrame:
    """Sum the measures by ``dimension``, ``member_id`` and ``complete`` (whether all six foreign keys resolve)."""
    facts = with_orphan_count(mart[FACT.name], mart, DIMENSIONS)
    fact_keys = unpivot_foreign_keys(
        facts, DIMENSIONS, "orphan_keys = 0 AS complete", *MEASURES, f"1 AS {FACT_ROWS}"
    )
    return fact_keys.groupBy("dimension", "member_id", "complete").agg(
        *_sum_measures(CUBE_MEASURES)
    )


def aggregate_by_attribute(key_totals: DataFrame, mart: Tables) -> DataFrame:
    """Sum the measures of complete facts by ``attribute`` and ``member``, from the output of ``aggregate_by_key``."""

    def aggregate_dimension(dimension: Dimension) -> DataFrame:
        member_totals = key_totals.filter(
            f"complete AND dimension = {literal(dimension.name)}"
        )
        member_totals = member_totals.withColumnRenamed("member_id", dimension.key)
        unpivot_sql = stack(
            ["attribute", "member"],
            ((literal(name), f"string({name})") for name in ATTRIBUTES[dimension]),
        )
        if ATTRIBUTES[dimension] == (dimension.key,):
            return member_totals.selectExpr(unpivot_sql, *CUBE_MEASURES)
        unpivoted = member_totals.join(mart[dimension.name], dimension.key).selectExpr(
            unpivot_sql, *CUBE_MEASURES
        )
        return unpivoted.groupBy("attribute", "member").agg(
            *_sum_measures(CUBE_MEASURES)
        )

    return union_all(map(aggregate_dimension, DIMENSIONS))


def aggregate_incomplete_facts(key_totals: DataFrame) -> DataFrame:
    """Return one row of totals for facts with a missing member, from the output of ``aggregate_by_key``."""
    # Every fact appears once per dimension, so any single dimension gives the total.
    return key_totals.filter(f"NOT complete AND dimension = {literal(DATE.name)}").agg(
        *_sum_measures(CUBE_MEASURES)
    )


def reconcile_totals(facts: DataFrame, incomplete_facts: DataFrame) -> DataFrame:
    """Sum the measures per ``scope``, split by whether the facts are included in its reports (``shown``).

    A scope is a dimension, which includes facts with a matching member, or 'all', which requires a match in all six.
    ``incomplete_facts`` is the subset of ``facts`` with ``missing_members``. A scope's two rows sum to the grand total.
    """
    scopes_sql = (
        "array("
        + ", ".join(literal(dimension.name) for dimension in DIMENSIONS)
        + ", 'all')"
    )
    grand_totals = browse(FlatStar(facts)).selectExpr(
        f"explode({scopes_sql}) AS scope", "*"
    )
    excluded_facts = incomplete_facts.selectExpr(
        "explode(array_append(missing_members, 'all')) AS scope",
        "*",
        f"1 AS {FACT_ROWS}",
    )
    contributions = [
        grand_totals.selectExpr("scope", "true AS shown", *CUBE_MEASURES),
        grand_totals.selectExpr("scope", "false AS shown"),
        excluded_facts.selectExpr(
            "scope",
            "true AS shown",
            *(f"0L - {name} AS {name}" for name in CUBE_MEASURES),
        ),
        excluded_facts.selectExpr("scope", "false AS shown", *CUBE_MEASURES),
    ]
    return (
        union_all(contributions)
        .groupBy("scope", "shown")
        .agg(*_sum_measures(CUBE_MEASURES))
    )


def _null_safe_in_sql(attribute: str, members: Collection) -> str:
    in_condition = f"{attribute} IN ({', '.join(map(literal, members)) or 'NULL'})"
    return (
        f"({in_condition} OR {attribute} IS NULL)" if None in members else in_condition
    )


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return exprs(
        *(
            f"{(amount_total if name in FACT.amounts else count_total)(name)} AS {name}"
            for name in measures
        )
    )


def _validate_names(
    kind: str, names: Sequence[str], valid_names: Sequence[str]
) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )
