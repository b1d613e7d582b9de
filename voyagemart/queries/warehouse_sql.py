"""DuckDB SQL equivalents of the queries in ``queries.warehouse``."""

from voyagemart.queries.mart_sql import MART
from voyagemart.schema import FACT, FOREIGN_KEYS, STAR_TABLES, Table

_MEASURE_TOTAL_TYPES = {
    "receitataxas": "DEC(28,2)",
    "numcontentores": "BIGINT",
    "teutotal": "DEC(28,2)",
    "numdias": "BIGINT",
}


def _column_definition_sql(table: Table, column: str) -> str:
    sql_type = "'date'"
    size = "NULL"
    exceeds_limit = "false"
    if column in table.text_limits:
        utf16_len = rf"length(regexp_replace({column}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"
        limit = table.text_limits[column]
        sql_type = "'varchar'"
        size = f"greatest(max({utf16_len}), {limit})"
        exceeds_limit = f"{utf16_len} > {limit}"
    elif column in table.amounts:
        precision = f"length(max(abs({column}))::VARCHAR) - 1"
        sql_type = "'decimal'"
        size = f"greatest({precision}, 10)"
        exceeds_limit = f"abs({column}) >= 100000000"
    elif table.columns[column] != "date":
        exceeds_limit = f"{column} IS NOT NULL AND try_cast({column} AS INT) IS NULL"
        sql_type = f"if(bool_or({exceeds_limit}), 'bigint', 'integer')"
    return f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, {sql_type} AS sql_type, {size}::INT AS size,
           {column not in (table.key, *FOREIGN_KEYS)} AS nullable, count(*) FILTER ({exceeds_limit}) AS values_over
    FROM full_{table.name}"""


def _export_stats_sql(
    table: Table, export_number: int, previous_stage: str, current_stage: str
) -> str:
    text_length = (
        f"sum(length(concat({', '.join(table.text_limits)})))"
        if table.text_limits
        else "0"
    )
    total_template = (
        "coalesce(sum({0}), 0)::{1} AS {0}" if table is FACT else "NULL::{1} AS {0}"
    )
    previous_count = (
        f"(SELECT count(*) FROM {previous_stage}_{table.name})"
        if previous_stage
        else "0"
    )
    return f"""
    SELECT {export_number} AS export_number, '{table.name}' AS table_name, count(*) - {previous_count} AS rows_sent,
           count(*) AS row_count, max({table.key}) AS max_key, coalesce({text_length}, 0)::BIGINT AS text_length,
           {", ".join(total_template.format(*measure_spec) for measure_spec in _MEASURE_TOTAL_TYPES.items())}
    FROM {current_stage}_{table.name}"""


_EXPORTS = ((1, "", "erp"), (2, "erp", "fed"), (3, "fed", "fed"))

WAREHOUSE_COLUMN_TYPES = f"""WITH {MART}
{" UNION ALL ".join(_column_definition_sql(table, column) for table in STAR_TABLES for column in table.columns)}"""

WAREHOUSE_INCREMENTAL_EXPORT = f"""WITH {MART},
erp_viagens AS (FROM full_viagens WHERE source = 'erp'), fed_viagens AS (FROM full_viagens WHERE source != 'supplement')
{" UNION ALL ".join(_export_stats_sql(table, *export) for table in STAR_TABLES for export in _EXPORTS)}"""
