"""Look up and create dimension members by natural key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.sql import exprs, literal, union_all
from voyagemart.operators.joins import null_safe_join
from voyagemart.operators.ordering import with_row_number
from voyagemart.runtime.scratch import Materializer, checkpoint
from voyagemart.schema import Dimension, Tables


def last_id(members: DataFrame, dimension: Dimension) -> int:
    """Return the largest surrogate key in use (at least 0). New members are numbered after it."""
    return members.selectExpr(f"greatest(max({dimension.key}), 0)").first()[0]


def compute_key_stats(tables: Tables, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return each dimension's counts of ``members`` and distinct ``natural_keys``, and its ``max_key`` (at least 0)."""
    return union_all(
        tables[dimension.name].selectExpr(
            f"{literal(dimension.name)} AS dimension",
            "count(*) AS members",
            f"count(DISTINCT struct({', '.join(dimension.natural_key)})) AS natural_keys",
            f"greatest(max({dimension.key}), 0) AS max_key",
        )
        for dimension in dimensions
    )


def lookup_natural_key(
    df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the member id for each row's natural key, and the number of matches as ``candidates``.

    Multiple matches resolve to the largest id, so the join never fans out. The id is null if there is no match.
    """
    lookup_df = members.groupBy(*dimension.natural_key).agg(
        *exprs(f"max({dimension.key}) AS {dimension.key}", "count(*) AS candidates")
    )
    return null_safe_join(df, lookup_df, dimension.natural_key).fillna(
        {"candidates": 0}
    )


def find_shadowed_members(tables: Tables, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return members whose natural key resolves to a different member, with that member's id as ``winner_id``."""

    def find_shadowed(dimension: Dimension) -> DataFrame:
        members = tables[dimension.name]
        matched = lookup_natural_key(
            members.withColumnRenamed(dimension.key, "member_id"), members, dimension
        )
        return matched.filter(
            f"candidates > 1 AND member_id != {dimension.key}"
        ).selectExpr(
            f"{literal(dimension.name)} AS dimension",
            "member_id",
            f"{dimension.key} AS winner_id",
            "candidates",
        )

    return union_all(map(find_shadowed, dimensions))


def assign_member_ids(
    df: DataFrame,
    members: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    order: str,
    after: int,
    keep: Materializer = checkpoint,
) -> DataFrame:
    """Return one row per distinct natural key in ``df``, with its existing or newly assigned ``surrogate_key``.

    Existing keys get the largest matching member id. The rest are flagged ``is_new`` and numbered from
    ``after + 1`` by ``first_seen``, their minimum ``order``. ``occurrences`` counts each key's rows. Rows and
    members are unioned and aggregated once, so hot keys are partially aggregated before the shuffle.
    """
    source_keys = df.selectExpr(*natural_key, f"{order} AS seen_at")
    distinct_keys = (
        union_all([source_keys, members.selectExpr(*natural_key, surrogate_key)])
        .groupBy(*natural_key)
        .agg(
            *exprs(
                "min(seen_at) AS first_seen",
                "count(seen_at) AS occurrences",
                f"max({surrogate_key}) AS known_id",
                f"max({surrogate_key}) IS NULL AS is_new",
            )
        )
        .filter("occurrences > 0")
    )
    numbered = with_row_number(
        distinct_keys, [F.desc("is_new"), "first_seen"], "next_id", after, keep
    )
    return numbered.selectExpr(
        "* EXCEPT (known_id, next_id)",
        f"coalesce(known_id, next_id) AS {surrogate_key}",
    )


def resolve_member_id(
    members: DataFrame, dimension: Dimension, attributes: Mapping[str, str]
) -> DataFrame:
    """Return one row with the ``member_id`` that matches ``attributes``, or the next id if there is no match.

    ``created`` is true for a new id, and ``members_after`` is the member count including any new member.
    """
    match_condition = " AND ".join(
        f"{column} = {literal(value)}" for column, value in attributes.items()
    )
    existing_id_sql = f"max({dimension.key}) FILTER (WHERE {match_condition})"
    return members.selectExpr(
        f"{literal(dimension.name)} AS dimension",
        f"{literal(attributes[dimension.natural_key[0]])} AS label",
        f"{existing_id_sql} IS NULL AS created",
        f"coalesce({existing_id_sql}, greatest(max({dimension.key}), 0) + 1) AS member_id",
        f"count(*) + IF({existing_id_sql} IS NULL, 1, 0) AS members_after",
    )
