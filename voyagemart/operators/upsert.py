"""Merge source rows into a target by updating, inserting or accumulating. Rows are never deleted.

Every merge result has an ``action`` column: 'updated' for a row on both sides, 'inserted' for one only in
the source and 'kept' for one only in the target.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs, union_all
from voyagemart.operators.joins import null_safe_join
from voyagemart.operators.members import assign_member_ids
from voyagemart.runtime.scratch import Materializer, checkpoint
from voyagemart.schema import Dimension


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols`` with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_cols, "max_by")


def get_earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols`` with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_cols, "min_by")


def upsert_by_id(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Overwrite members whose id is in ``source``, even with null values, and insert the other source rows.

    Insert-only attributes keep their existing value. ``changed`` flags members whose values actually changed.
    """
    attributes_sql = f"struct({', '.join(dimension.attributes)})"
    existing = target.selectExpr(dimension.key, f"{attributes_sql} AS stored")
    incoming = source.selectExpr(dimension.key, f"{attributes_sql} AS incoming")

    def merged_value_sql(column: str) -> str:
        preferred, fallback = (
            ("stored", "incoming")
            if column in dimension.insert_only
            else ("incoming", "stored")
        )
        return f"IF({preferred} IS NULL, {fallback}.{column}, {preferred}.{column})"

    unchanged_sql = " AND ".join(
        f"stored.{column} <=> {merged_value_sql(column)}"
        for column in dimension.attributes
    )
    return existing.join(incoming, dimension.key, "full").selectExpr(
        dimension.key,
        *(f"{merged_value_sql(column)} AS {column}" for column in dimension.attributes),
        _merge_action_sql("stored IS NOT NULL", "incoming IS NOT NULL"),
        f"stored IS NOT NULL AND NOT ({unchanged_sql}) AS changed",
    )


def upsert_by_natural_key(
    target: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    after: int,
    keep: Materializer = checkpoint,
) -> DataFrame:
    """Insert source members with a new natural key, assigning ids from ``after + 1``. Existing rows are unchanged.

    Source ids are used only for ordering. If several existing members share a matched natural key,
    the one that lookups resolve to is marked 'updated'. ``changed`` is always false.
    """
    key = dimension.key
    natural_key = dimension.natural_key
    member_ids = assign_member_ids(
        source, target, natural_key, key, order=key, after=after, keep=keep
    )
    existing = dimension.conform(target).join(
        member_ids.filter("NOT is_new").selectExpr(key, "is_new"), key, "left"
    )
    new_ids = member_ids.filter("is_new").selectExpr(*natural_key, key, "is_new")
    inserted = null_safe_join(
        source.selectExpr(*dimension.attributes), new_ids, natural_key, "inner"
    )
    return existing.unionByName(inserted).selectExpr(
        *dimension.columns,
        _merge_action_sql("is_new IS NOT TRUE", "is_new IS NOT NULL"),
        "false AS changed",
    )


def merge_totals(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Merge ``source`` into ``target`` by summing the source's non-key columns across both for each key."""
    sum_exprs = (
        f"CAST(sum({column}) AS {dtype}) AS {column}"
        for column, dtype in source.dtypes
        if column not in key_cols
    )
    combined = union_all(
        [
            target.selectExpr(*source.columns, "true AS stored"),
            source.selectExpr("*", "false AS stored"),
        ]
    )
    return combined.groupBy(*key_cols).agg(
        *exprs(*sum_exprs, _merge_action_sql("any(stored)", "any(NOT stored)"))
    )


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_func: str
) -> DataFrame:
    """Keep one row per key. Aggregating instead of ranking means a hot key shuffles only one row per task."""
    values_sql = ", ".join(column for column in df.columns if column not in key_cols)
    agg_sql = (
        f"{agg_func}(struct({values_sql}), struct({', '.join(order_cols)})) AS picked"
    )
    return df.groupBy(*key_cols).agg(*exprs(agg_sql)).selectExpr(*key_cols, "picked.*")


def _merge_action_sql(in_target: str, in_source: str) -> str:
    return f"CASE WHEN NOT ({in_source}) THEN 'kept' WHEN {in_target} THEN 'updated' ELSE 'inserted' END AS action"
