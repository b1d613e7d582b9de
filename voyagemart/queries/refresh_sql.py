"""DuckDB SQL equivalents of the queries in ``queries.refresh``."""

from voyagemart.queries.erp_sql import VOYAGE_PROBLEMS
from voyagemart.queries.mart_sql import (
    MART,
    MEASURES,
    OUTPUT_FOREIGN_KEYS,
    render_per_dimension,
)

FULL_REFRESH = f"""WITH {MART}
SELECT source, source_id, idviagens, {MEASURES}, {OUTPUT_FOREIGN_KEYS}, tipoviagem_idtipoviagem FROM full_viagens"""

FULL_REFRESH_LEGACY = f"""WITH {MART}
SELECT 'erp' AS source, idviagem AS source_id, legacy_revenue::DECIMAL(18,2) AS receitataxas, numcontentores,
       legacy_weight::DECIMAL(18,2) AS teutotal, contagemviagens, numdias
FROM fact
UNION ALL SELECT 'history', linha, {MEASURES} FROM loaded
WHERE ficheiro NOT IN (SELECT ficheiro FROM judged WHERE outcome IN ('bad_age', 'bad_capacity'))
UNION ALL SELECT 'supplement', instrucao, {MEASURES} FROM fact_statement WHERE outcome = 'loaded'"""

FULL_REFRESH_RESTART = f"""WITH {MART},
earlier(table_name, row_count, distinct_keys, max_key) AS (
    {render_per_dimension("SELECT '{table}', count(*), count(DISTINCT {key}), max({key}) FROM erp_{table}")}
    UNION ALL SELECT 'viagens', count(*), count(*), nullif(count(*), 0) FROM fact),
later AS (
    {render_per_dimension("SELECT '{table}', count(*), count(DISTINCT {key}), max({key}) FROM full_{table}")}
    UNION ALL SELECT 'viagens', count(*), count(DISTINCT idviagens), max(idviagens) FROM full_viagens)
SELECT 'before' AS moment, * FROM earlier
UNION ALL SELECT 'stopped', * FROM earlier
UNION ALL SELECT 'restarted', * FROM later"""

_TABLE_SIZES = """SELECT '{table}', count(*), max({key}), NULL FROM {{0}}_{table}"""
_PUBLISHED = f"""{render_per_dimension(_TABLE_SIZES)}
    UNION ALL SELECT 'viagens', count(*), max(idviagens), coalesce(sum(receitataxas), 0) FROM {{0}}_viagens"""

REFRESH_MISSING_SOURCES = f"""WITH {MART}, fed_viagens AS (FROM full_viagens WHERE source != 'supplement'),
published(table_name, row_count, max_key, revenue, run_number) AS (
    SELECT *, unnest([1, 2]) FROM ({_PUBLISHED.format("full")}) UNION ALL SELECT *, 3 FROM ({_PUBLISHED.format("fed")}))
SELECT run_number, table_name, if(run_number = 2, 'failed', 'published') AS status,
       [NULL, 'taxas', 'suplemento_membros,suplemento_viagens'][run_number] AS missing_inputs,
       row_count, max_key, revenue::DECIMAL(28,2) AS revenue
FROM published"""

QUARANTINE_SUMMARY = f"""WITH {MART}, {VOYAGE_PROBLEMS},
rejected(source, reason, id) AS (
    SELECT 'erp', problem, idviagem FROM voyage_problem WHERE problem NOT LIKE '%too_large'
    UNION ALL SELECT 'history', outcome, linha FROM judged WHERE outcome LIKE 'bad%'
    UNION ALL SELECT 'supplement_member', outcome, instrucao FROM member_statement WHERE outcome != 'loaded'
    UNION ALL SELECT 'supplement', outcome, instrucao FROM fact_statement WHERE outcome != 'loaded')
SELECT source, reason, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id FROM rejected GROUP BY 1, 2"""

SUPPLEMENT_MEMBERS_LOAD = (
    f"WITH {MART} SELECT instrucao, tabela, member_id, outcome FROM member_statement"
)

SUPPLEMENT_FACTS_LOAD = f"""WITH {MART}
SELECT instrucao, outcome, idviagens, orphan_keys
FROM fact_statement LEFT JOIN counted_viagens ON source = 'supplement' AND source_id = instrucao"""
