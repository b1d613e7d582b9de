"""Shared SQL expressions for corpus operators, and helpers that isolate passthrough columns from internal ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

PassthroughColumns = Sequence[str] | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_text(column: str) -> str:
    """Return SQL that replaces null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return f"coalesce(make_valid_utf8({quoted(column)}), '')"


def hash_to_unit_interval(hash_expr: str) -> str:
    """Return SQL that maps a 64-bit hash to a double in [0, 1)."""
    return f"(shiftrightunsigned({hash_expr}, 11) / {1 << 53}D)"


def pack_passthrough_columns(df: DataFrame, carry: PassthroughColumns = None) -> str:
    """Return SQL that packs the ``carry`` columns (all columns by default) into a struct named ``carried``."""
    return f"struct({', '.join(map(quoted, carry or df.columns))}) AS carried"


def unpack_passthrough_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of ``carried``, followed by ``result_columns``, which replace fields of the same name."""
    result_names = {name.lower() for name in result_columns}
    passthrough_columns = (
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_names
    )
    return df.selectExpr(
        *(f"carried.{quoted(name)}" for name in passthrough_columns), *result_columns
    )
