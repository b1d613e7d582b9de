"""Helpers for building SQL expressions and combining DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: str | float | Decimal | date | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape the brace to prevent Spark's variable substitution of "${...}".
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, (int, float)):
        return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for use in ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in expressions]


def stack(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a ``stack`` expression that expands each input row into the given rows of expressions."""
    rows = list(rows)
    values = ", ".join(value for row in rows for value in row)
    return f"stack({len(rows)}, {values}) AS ({', '.join(columns)})"


def as_json(columns: Iterable[str]) -> str:
    """Serialize the columns as a JSON object, keeping nulls distinct from empty strings."""
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_labels_df(
    spark: SparkSession, columns: Sequence[str], labels: Iterable[Sequence[str]]
) -> DataFrame:
    """Create a small DataFrame of string labels. Union it with a report's input to retain groups with no data."""
    return spark.range(1, numPartitions=1).selectExpr(
        stack(columns, (map(literal, row) for row in labels))
    )
