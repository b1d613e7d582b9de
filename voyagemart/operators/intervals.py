"""Sweep-line operators that count date interval endpoints instead of self-joining or exploding intervals by day.

Dates are split into fixed-size bins, and each interval is replicated into every bin it overlaps.
Every window is partitioned by bin, so a skewed group is distributed across all the bins it spans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs, stack

# Several times the typical voyage duration, so few intervals span more than one bin.
BIN_SIZE_DAYS = 64

_BIN_START_SQL = f"date_from_unix_date(_block * {BIN_SIZE_DAYS})"


def count_overlaps(
    df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Count the other rows in its group that each distinct interval overlaps, omitting intervals with no overlaps.

    Requires ``start_col < end_col``; adjacent intervals do not overlap. An interval overlaps all
    intervals that start before it ends, minus those that have ended by the time it starts. Two intervals
    that both carry over into a bin were already counted in an earlier bin and are not counted again.
    """
    intervals = df.groupBy(*group_cols, start_col, end_col).agg(
        *exprs("count(*) AS _copies")
    )
    endpoints = _explode_into_bins(
        intervals, start_col, f"date_sub({end_col}, 1)"
    ).selectExpr(
        "*",
        f"{start_col} < {_BIN_START_SQL} AS _carried",
        stack(["_day", "_starts"], [(start_col, "true"), (end_col, "false")]),
    )

    def running_count_sql(condition: str) -> str:
        window = f"PARTITION BY {', '.join(group_cols)}, _block ORDER BY _day, _starts ROWS UNBOUNDED PRECEDING"
        return f"sum(IF({condition}, _copies, 0)) OVER ({window})"

    term_sql = f"""
        CASE WHEN _starts THEN -({running_count_sql("NOT _starts")})
             WHEN _carried THEN {running_count_sql("_starts AND NOT _carried")}
             ELSE {running_count_sql("_starts")} END"""
    return (
        endpoints.selectExpr(*group_cols, start_col, end_col, f"{term_sql} AS _term")
        .groupBy(*group_cols, start_col, end_col)
        .agg(*exprs(f"sum(_term) - 1 AS {output_col}"))
        .filter(f"{output_col} > 0")
    )


def aggregate_active_intervals_by_day(
    df: DataFrame, start_col: str, end_col: str, owner_col: str, load_col: str
) -> DataFrame:
    """Aggregate the active rows for each ``day`` covered by at least one interval, with inclusive bounds.

    The metrics are the number of ``intervals``, their distinct ``owners``, their total ``load`` and
    the number ``ending`` that day. A row emits a positive delta on its first day and a negative one
    after its last, and counts towards ``owners`` only from the first day not covered by its owner's earlier rows.
    """
    segments = (
        _explode_into_bins(df.filter(f"{start_col} <= {end_col}"), start_col, end_col)
        .selectExpr(
            "*",
            f"greatest({start_col}, {_BIN_START_SQL}) AS _from",
            f"least(date_add({end_col}, 1), date_add({_BIN_START_SQL}, {BIN_SIZE_DAYS})) AS _before",
        )
        .groupBy(owner_col, "_block", "_from", "_before")
        .agg(
            *exprs(
                "count(*) AS copies",
                f"coalesce(sum({load_col}), 0) AS carried",
                f"count_if({end_col} < _before) AS ends",
            )
        )
    )
    preceding_window = f"PARTITION BY {owner_col}, _block ORDER BY _from, _before ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    first_uncovered_sql = f"least(greatest(_from, max(_before) OVER ({preceding_window})), _before) AS _uncovered"

    metrics = ("intervals", "owners", "load", "ending")
    deltas = [
        ("_from", "copies", "0L", "carried", "0L"),
        ("_uncovered", "0L", "1L", "0L", "0L"),
        ("date_sub(_before, 1)", "0L", "0L", "0L", "ends"),
        ("_before", "-copies", "-1L", "-carried", "-ends"),
    ]
    bin_window = "OVER (PARTITION BY _block ORDER BY _day)"
    return (
        segments.selectExpr("*", first_uncovered_sql)
        .selectExpr("_block", stack(["_day", *metrics], deltas))
        .groupBy("_block", "_day")
        .agg(*exprs(*(f"sum({metric}) AS {metric}" for metric in metrics)))
        .selectExpr(
            "_day",
            f"date_sub(lead(_day) {bin_window}, 1) AS _until",
            *(f"sum({metric}) {bin_window} AS {metric}" for metric in metrics),
        )
        .filter("intervals > 0")
        .selectExpr("explode(sequence(_day, _until)) AS day", *metrics)
    )


def _explode_into_bins(df: DataFrame, first_day: str, last_day: str) -> DataFrame:
    first_bin, last_bin = (
        f"int(floor(unix_date({day}) / {BIN_SIZE_DAYS}))"
        for day in (first_day, last_day)
    )
    return df.selectExpr("*", f"explode(sequence({first_bin}, {last_bin})) AS _block")
