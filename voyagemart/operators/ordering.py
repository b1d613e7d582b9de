"""Consecutive row numbers, running totals and lag values without a single-partition sort.

Each operator range-partitions, sorts and materializes the rows, which fixes the partition boundaries.
Partitions are then processed in parallel and combined using one summary row per partition.
``order`` must uniquely order the rows for results to be deterministic.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from voyagemart.functions.sql import exprs
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import Materializer, checkpoint

SortOrder = Sequence[str | Column]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    after: int = 0,
    keep: Materializer = checkpoint,
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, sorted by ``order`` and starting at ``after + 1``."""
    partitioned_df, num_ranges = _range_partition_and_sort(df, order, keep)
    [row_offsets] = (
        _compute_prefix_sums(partitioned_df, num_ranges, "count(*)")
        if num_ranges > 1
        else [[0]]
    )
    row_number_sql = f"{_range_lookup_sql(row_offsets, 'bigint')} + _position + {after + 1} AS {output_col}"
    return partitioned_df.selectExpr("* EXCEPT (_range, _position)", row_number_sql)


def with_running_total(
    df: DataFrame, order: SortOrder, value_col: str, keep: Materializer = checkpoint
) -> DataFrame:
    """Add a 1-based row number (``place``) and the ``running_total`` and ``grand_total`` of ``value_col``."""
    dtype = dict(df.dtypes)[value_col]
    partitioned_df, num_ranges = _range_partition_and_sort(df, order, keep)
    row_offsets, value_offsets = _compute_prefix_sums(
        partitioned_df, num_ranges, "count(*)", f"sum({value_col})"
    )
    local_total_sql = f"sum({value_col}) OVER (PARTITION BY _range ORDER BY _position ROWS UNBOUNDED PRECEDING)"
    return _repartition_by_range_id(partitioned_df, num_ranges).selectExpr(
        "* EXCEPT (_range, _position)",
        f"{_range_lookup_sql(row_offsets, 'bigint')} + _position + 1 AS place",
        f"CAST({_range_lookup_sql(value_offsets, dtype)} + coalesce({local_total_sql}, 0) AS {dtype}) AS running_total",
        f"CAST('{value_offsets[-1]}' AS {dtype}) AS grand_total",
    )


def with_group_row_number(
    df: DataFrame,
    group_col: str,
    order: SortOrder,
    output_col: str,
    previous: Sequence[str] = (),
    keep: Materializer = checkpoint,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, and lag the ``previous`` columns as ``previous_<column>``.

    Equivalent to ``row_number`` and ``lag`` for groups too large for one task. A skewed group spans many
    ranges, and each range receives the group's row count and last row from the preceding ranges.
    """
    partitioned_df, num_ranges = _range_partition_and_sort(
        df, [group_col, *order], keep
    )
    last_values = (f"max_by({column}, _position) AS {column}" for column in previous)
    range_summaries = partitioned_df.groupBy("_range", group_col).agg(
        *exprs("count(*) AS _rows", *last_values)
    )
    group_window = f"PARTITION BY {group_col} ORDER BY _range"
    range_offsets = range_summaries.selectExpr(
        "_range",
        group_col,
        f"sum(_rows) OVER ({group_window}) - _rows AS _rows_before",
        *(
            f"lag({column}) OVER ({group_window}) AS _last_{column}"
            for column in previous
        ),
    ).filter("_rows_before > 0")

    # Only a range's first group can continue from an earlier range, so at most one row per range is broadcast.
    joined = null_safe_join(
        _repartition_by_range_id(partitioned_df, num_ranges),
        F.broadcast(range_offsets),
        ["_range", group_col],
    )
    local_window = f"PARTITION BY _range, {group_col} ORDER BY _position"
    return joined.selectExpr(
        *df.columns,
        f"coalesce(_rows_before, 0) + row_number() OVER ({local_window}) AS {output_col}",
        *(
            f"lag({column}, 1, _last_{column}) OVER ({local_window}) AS previous_{column}"
            for column in previous
        ),
    )


def _range_partition_and_sort(
    df: DataFrame, order: SortOrder, keep: Materializer
) -> tuple[DataFrame, int]:
    """Return the materialized rows with their ``_range`` and ``_position`` within it, and the number of ranges."""
    observation = Observation()
    position_sql = f"monotonically_increasing_id() & {_POSITION_MASK} AS _position"
    partitioned_df = keep(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr("*", "spark_partition_id() AS _range", position_sql)
        .observe(observation, F.expr("coalesce(max(_range), 0) + 1 AS ranges"))
    )
    return partitioned_df, observation.get["ranges"]


def _repartition_by_range_id(partitioned_df: DataFrame, num_ranges: int) -> DataFrame:
    """Put each range in its own partition. A window's default hash partitioning would distribute ranges unevenly."""
    return (
        partitioned_df.repartitionById(num_ranges, "_range")
        if num_ranges > 1
        else partitioned_df
    )


def _compute_prefix_sums(
    partitioned_df: DataFrame, num_ranges: int, *aggregates: str
) -> list[list]:
    """Return each additive aggregate's exclusive prefix sums over the ranges, followed by its grand total."""
    totals_by_range = {
        range_id: totals
        for range_id, *totals in partitioned_df.groupBy("_range")
        .agg(*exprs(*aggregates))
        .collect()
    }
    ordered_totals = (
        totals_by_range.get(range_id, [0] * len(aggregates))
        for range_id in range(num_ranges)
    )
    return [
        list(accumulate((total or 0 for total in totals), initial=0))
        for totals in zip(*ordered_totals)
    ]


def _range_lookup_sql(values: list, dtype: str) -> str:
    """Build SQL to index ``values`` by ``_range``. One constant-folded string literal stays cheap for many ranges."""
    return f"CAST(split('{' '.join(map(str, values))}', ' ') AS array<{dtype}>)[_range]"
