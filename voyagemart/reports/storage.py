"""Reports on the mart's current and projected storage size."""

from pyspark.sql import DataFrame

from voyagemart.functions.amounts import count_total
from voyagemart.functions.sql import exprs, literal, stack, union_all
from voyagemart.operators.integrity import unpivot_foreign_keys
from voyagemart.plans.star import MartStar, Star
from voyagemart.schema import DIMENSIONS, FACT, FOREIGN_KEYS, STAR_TABLES, Table, Tables
from voyagemart.sources.store import Snapshot

# A row-store warehouse with 8 KiB pages: usable bytes per page, and bytes of header and slot per row.
PAGE_BYTES = 8192
PAGE_PAYLOAD = 8096
ROW_OVERHEAD = 9
# An index entry holds the indexed key and the fact's primary key. Pages of a growing B-tree are about 70% full.
INDEX_ENTRY_BYTES = 16 + ROW_OVERHEAD
INDEX_FILL = 0.7

_YEARS_COVERED = "max(year(datacompleta)) - min(year(datacompleta)) + 1"


def compute_fixed_row_bytes(table: Table) -> int:
    """Return a row's fixed-width size: 8 bytes per key or decimal and 4 per other number or date, even if null."""
    key_columns = {table.key, *FOREIGN_KEYS}
    fixed_columns = {
        column: dtype for column, dtype in table.columns.items() if dtype != "string"
    }
    return sum(
        8 if column in key_columns or dtype.startswith("decimal") else 4
        for column, dtype in fixed_columns.items()
    )


def row_bytes_sql(table: Table) -> str:
    """Build a SQL expression for a row's logical size: fixed-width bytes plus the UTF-8 length of its strings."""
    length_exprs = (
        f"coalesce(octet_length({column}), 0)"
        for column, dtype in table.columns.items()
        if dtype == "string"
    )
    return " + ".join([str(compute_fixed_row_bytes(table)), *length_exprs])


def project_logical_size(dimensions: Tables, star: Star, years: int = 5) -> DataFrame:
    """Project the row count and logical bytes of each table for each year ahead.

    Dimension sizes stay constant, and the fact table grows by its mean arrivals per calendar year.
    """
    years_ahead_expr = f"explode(sequence(0, {years})) AS years_ahead"
    dimension_sizes_df = union_all(
        _compute_table_size(dimensions[dimension.name], dimension)
        for dimension in DIMENSIONS
    )
    fact_sizes_df = (
        star.facts("datacompleta")
        .selectExpr(
            "count(*) AS today", f"coalesce({_YEARS_COVERED}, 1) AS years_covered"
        )
        .selectExpr("*", years_ahead_expr)
        .selectExpr(
            f"{literal(FACT.name)} AS table_name",
            "years_ahead",
            "today + (years_ahead * today) div years_covered AS row_count",
            f"row_count * {compute_fixed_row_bytes(FACT)} AS logical_bytes",
        )
    )
    return fact_sizes_df.unionByName(
        dimension_sizes_df.selectExpr("*", years_ahead_expr)
    )


def estimate_physical_size(mart: Snapshot, years: int = 5) -> DataFrame:
    """Estimate disk usage in bytes per table, ``structure`` and year ahead.

    'parquet' scales the measured size of the stored files, which rely on sort order instead of indexes.
    The other structures model the table and the fact's date and ship indexes in a row-store warehouse.
    Each table grows at its historical rate: fact rows, or referenced dimension members, per year covered.
    The years covered span the 1st to 99th percentile of the fact dates, to exclude outliers such as mistyped dates.
    """
    first_year_expr, last_year_expr = (
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY year(datacompleta))"
        for quantile in (0.01, 0.99)
    )
    years_covered = (
        MartStar(mart)
        .facts("datacompleta")
        .selectExpr(f"int({last_year_expr} - {first_year_expr}) + 1")
        .first()[0]
        or 1
    )
    sizes_df = union_all(
        _compute_table_size(mart.read(table), table).selectExpr(
            "*", f"bigint({mart.stored_bytes(table)}) AS file_bytes"
        )
        for table in STAR_TABLES
    )
    referenced_counts_df = (
        unpivot_foreign_keys(mart.read(FACT), DIMENSIONS)
        .groupBy(*exprs("dimension AS table_name"))
        .agg(*exprs("hll_sketch_estimate(hll_sketch_agg(member_id)) AS members_used"))
    )
    growth_expr = f"(years_ahead * least(members_used, today)) div {years_covered}"
    projected_df = (
        sizes_df.join(referenced_counts_df, "table_name", "left")
        .selectExpr(
            "* EXCEPT (row_count)",
            "row_count AS today",
            f"explode(sequence(0, {years})) AS years_ahead",
        )
        .selectExpr("*", f"today + {growth_expr} AS row_count")
    )

    rows_per_page_expr = f"greatest(floor({PAGE_PAYLOAD} / (try_divide(logical_bytes, today) + {ROW_OVERHEAD})), 1)"
    entries_per_page = int(PAGE_PAYLOAD * INDEX_FILL / INDEX_ENTRY_BYTES)
    # Dividing by (entries_per_page - 1) accounts for the B-tree's internal pages as well as its leaves.
    index_bytes_expr = f"ceil(row_count / {entries_per_page - 1}) * {PAGE_BYTES}"
    structures = [
        (
            "'parquet'",
            "coalesce(ceil(file_bytes * try_divide(row_count, today)), file_bytes)",
        ),
        ("'warehouse_table'", f"ceil(row_count / {rows_per_page_expr}) * {PAGE_BYTES}"),
        ("'warehouse_date_index'", index_bytes_expr),
        ("'warehouse_ship_index'", index_bytes_expr),
    ]
    return (
        projected_df.selectExpr("*", stack(["structure", "disk_bytes"], structures))
        .filter(
            f"table_name = {literal(FACT.name)} OR NOT endswith(structure, 'index')"
        )
        .selectExpr("table_name", "structure", "years_ahead", "row_count", "disk_bytes")
    )


def _compute_table_size(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        f"{literal(table.name)} AS table_name",
        "count(*) AS row_count",
        f"{count_total(row_bytes_sql(table))} AS logical_bytes",
    )
