"""Exact distinct counts of integer ids."""

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs


def count_distinct_ids(
    df: DataFrame, group_col: str, id_col: str, output_col: str, **aggregates: str
) -> DataFrame:
    """Count distinct ``id_col`` values per group as ``output_col``, along with any additive ``aggregates``.

    ``count(DISTINCT)`` shuffles one row per id, twice. This packs 64 consecutive ids into one bitmap
    word per row instead, which adds no cost for sparse ids and avoids most of both shuffles for
    sequential ids. A skewed group is still distributed across many tasks.
    """
    bitmap_sql = f"bit_or(1L << int({id_col} & 63)) AS _ids"
    partial_aggs = (
        f"{aggregate} AS {alias}" for alias, aggregate in aggregates.items()
    )
    bitmaps = df.groupBy(*exprs(group_col, f"{id_col} >> 6")).agg(
        *exprs(bitmap_sql, *partial_aggs)
    )
    distinct_count_sql = f"coalesce(sum(bit_count(_ids)), 0) AS {output_col}"
    return bitmaps.groupBy(group_col).agg(
        *exprs(
            distinct_count_sql, *(f"sum({alias}) AS {alias}" for alias in aggregates)
        )
    )
