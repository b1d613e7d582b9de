"""Exact quantiles of low-cardinality columns, such as durations in days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the occurrences of each value per group as ``frequency``."""
    return df.groupBy(*group_cols, value_col).agg(*exprs("count(*) AS frequency"))


def compute_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: str,
) -> DataFrame:
    """Compute the named nearest-rank ``percentiles`` per group from the output of ``build_histogram``.

    Only a group's distinct values are sorted, regardless of its row count. Null values are ignored.
    Any ``extra_aggs`` over the histogram are computed in the same pass.
    """
    weight_sql = f"IF({value_col} IS NULL, 0, frequency)"
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum({weight_sql}) OVER ({group_window} ORDER BY {value_col}) AS _up_to",
        f"sum({weight_sql}) OVER ({group_window}) AS _all",
    )
    percentile_aggs = (
        f"min(IF(_up_to * 100 >= _all * {percentile}, {value_col}, NULL)) AS {alias}"
        for alias, percentile in percentiles.items()
    )
    return cumulative.groupBy(*group_cols).agg(*exprs(*extra_aggs, *percentile_aggs))
