"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from voyagemart.queries.mart_sql import (
    ERP,
    FEED,
    HISTORY,
    REVENUE,
    SUPPLEMENT_MEMBER_CTE,
    render_per_dimension,
)
from voyagemart.schema import DIMENSIONS, FACT, STAR_TABLES, Table

_COMBINED_MEMBER_IDS = f"""{ERP}, {SUPPLEMENT_MEMBER_CTE},
pooled(dimension, member_id, instrucao) AS (
    SELECT tabela, member_id, instrucao FROM stated_member WHERE known_table
    UNION ALL {render_per_dimension("SELECT '{table}', {key}, NULL FROM erp_{table}")})"""


def _limit_counts_sql(source: str, table: Table, column: str) -> str:
    if source == "erp":
        from_clause = "fact" if table is FACT else f"erp_{table.name}"
    else:
        from_clause = (
            "suplemento_viagens"
            if table is FACT
            else f"suplemento_membros WHERE tabela = '{table.name}'"
        )
    if column in table.amounts:
        exceeds_limit = f"abs({column}) >= 100000000"
        max_length = "NULL"
    else:
        exceeds_limit = f"length({column}) > {table.text_limits[column]}"
        max_length = f"max(length({column}))"
    return f"""
    SELECT '{source}' AS source, '{column}' AS column_name, count({column}) AS checked,
           count(*) FILTER ({exceeds_limit}) AS violations, {max_length}::INT AS longest
    FROM {from_clause}"""


CHECK_PRIMARY_KEYS = f"""WITH {_COMBINED_MEMBER_IDS}
SELECT dimension, member_id, if(member_id IS NULL, 'null_key', 'duplicate_key') AS problem, count(*) AS occurrences,
       count(instrucao) < count(*) AS in_erp, min(instrucao) AS first_instrucao
FROM pooled GROUP BY dimension, member_id HAVING member_id IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEYS = f"WITH {_COMBINED_MEMBER_IDS}" + render_per_dimension("""
SELECT '{table}' AS dimension, count(*) FILTER (id IS NULL) AS null_keys, count(*) FILTER (orphan) AS orphan_facts,
       count(DISTINCT id) FILTER (orphan) AS orphan_keys,
       coalesce(sum(receitataxas) FILTER (orphan), 0)::DECIMAL(28,2) AS orphan_revenue
FROM (SELECT {table}_{key} AS id, receitataxas,
             id IS NOT NULL AND NOT EXISTS (FROM pooled WHERE dimension = '{table}' AND member_id = id) AS orphan
      FROM suplemento_viagens)""")

CHECK_COLUMN_LIMITS = f"WITH {ERP}" + " UNION ALL ".join(
    _limit_counts_sql(source, table, column)
    for source in ("erp", "supplement")
    for table in STAR_TABLES
    for column in (*table.text_limits, *table.amounts)
)

CHECK_CALENDAR_MEMBERS = """
SELECT * FROM (
    SELECT instrucao, unnest(['ano', 'semestre', 'mes', 'dia']) AS field, idtempo,
           unnest([ano, semestre, mes, dia]) AS stored_value,
           unnest([year(datacompleta), if(month(datacompleta) <= 6, 1, 2), month(datacompleta), day(datacompleta)])::INT
               AS right_value
    FROM suplemento_membros WHERE tabela = 'tempo' AND datacompleta IS NOT NULL)
WHERE stored_value IS DISTINCT FROM right_value
UNION ALL
SELECT instrucao, 'datacompleta', idtempo, NULL, NULL
FROM suplemento_membros WHERE tabela = 'tempo' AND datacompleta IS NULL"""

_UNUSED_MEMBERS = render_per_dimension(
    """
SELECT '{table}' AS dimension, {key} AS member_id,
       if({key} IN (SELECT {key} FROM erp_{table}), 'erp', 'history') AS source
FROM fed_{table} WHERE {key} NOT IN (SELECT {key} FROM fact UNION ALL SELECT {key} FROM history_fact)"""
)

MEMBERS_WITHOUT_FACTS = (
    f"WITH {HISTORY} SELECT * FROM ({_UNUSED_MEMBERS}) WHERE dimension != 'tipoviagem'"
)

LOAD_AUDIT = f"""WITH {ERP},
sailed AS (FROM voyage WHERE completed AND to_port),
items(item, row_count) AS (
    {render_per_dimension("SELECT '{table}', count(*) FROM erp_{table}")}
    UNION ALL SELECT 'not_completed', count(*) FROM voyage WHERE NOT completed
    UNION ALL SELECT 'other_destination', count(*) FROM voyage WHERE completed AND NOT to_port
    UNION ALL SELECT 'unknown_ship', count(*) FROM sailed ANTI JOIN barco ON idbarco = barco_idbarco
    UNION ALL SELECT 'quarantined', count(*)
              FROM sailed SEMI JOIN barco ON idbarco = barco_idbarco ANTI JOIN fact USING (idviagem)
    UNION ALL SELECT 'viagens', count(*) FROM fact)
SELECT *, item IN ('tempo', 'viagens') AND row_count = 0 AS warning FROM items"""

_LOAD_OUTCOME = """
    CASE WHEN idviagem IS NULL THEN 'no_voyage' WHEN NOT completed THEN 'not_completed'
         WHEN NOT to_port THEN 'other_destination'
         WHEN idviagem NOT IN (SELECT idviagem FROM fact) THEN 'not_loadable' ELSE 'loaded' END AS fate"""

FEE_RECONCILIATION = f"""WITH {ERP},
fees AS (SELECT valor, {_LOAD_OUTCOME} FROM taxas LEFT JOIN voyage ON idviagem = viagem_idviagem)
SELECT fate, count(*) AS fee_rows, coalesce(sum(valor), 0)::DECIMAL(28,2) AS fee_usd,
       if(fate = 'loaded', (SELECT {REVENUE} FROM fact), NULL) AS revenue_eur
FROM fees GROUP BY fate"""

CONTAINER_RECONCILIATION = f"""WITH {ERP},
booked AS (
    SELECT pesocontentor, {_LOAD_OUTCOME},
           row_number() OVER (booking ORDER BY pesocontentor DESC NULLS LAST) AS copy,
           count(DISTINCT pesocontentor) OVER booking AS weights
    FROM contentores LEFT JOIN voyage ON idviagem = viagem_idviagem
    WINDOW booking AS (PARTITION BY viagem_idviagem, idcontentor))
SELECT fate, count(*) AS container_rows, count(*) FILTER (copy = 1) AS containers,
       count(*) FILTER (copy = 1 AND weights > 1) AS conflicts,
       coalesce(sum(pesocontentor), 0)::DECIMAL(28,2) AS weight,
       coalesce(sum(pesocontentor) FILTER (copy > 1), 0)::DECIMAL(28,2) AS repeated_weight
FROM booked GROUP BY fate"""

FANOUT_OVERSTATEMENT = f"""WITH {ERP}
SELECT idempresabarco, ano, count(*) AS voyages,
       count(*) FILTER (legacy_revenue != receitataxas OR legacy_weight != teutotal) AS affected,
       {REVENUE}, sum(legacy_revenue)::DECIMAL(28,2) AS legacy_revenue,
       sum(teutotal)::DECIMAL(28,2) AS weight, sum(legacy_weight)::DECIMAL(28,2) AS legacy_weight
FROM fact GROUP BY idempresabarco, ano"""

HISTORY_FALLBACK_REPORT = f"WITH {FEED}" + " UNION ALL ".join(
    f"""
    SELECT ficheiro, '{field}' AS field, count(*) AS facts,
           count(*) FILTER (coalesce(raw.{field}, '') = '') AS empty_values,
           count(*) FILTER (raw.{field} != '' AND {field} IS NULL) AS malformed_values
    FROM loaded GROUP BY ficheiro"""
    for field in ("taxa", "numerocontentares", "peso", "datapartida")
)

CROSS_SOURCE_DUPLICATE_VOYAGES = f"""WITH {ERP}, {FEED}
SELECT linha, idviagem, (h.datacompleta - f.datacompleta)::INT AS day_gap,
       count(*) OVER (PARTITION BY linha) AS candidates
FROM loaded h JOIN fact f USING (nomebarco, cidade, pais)
WHERE abs(day_gap) <= 1 AND '' NOT IN (nomebarco, cidade, pais)
QUALIFY row_number() OVER (PARTITION BY linha ORDER BY abs(day_gap), idviagem) = 1"""

ERP_DUPLICATE_VOYAGES = f"""WITH {ERP}
SELECT idviagem, min(idviagem) OVER alike AS first_idviagem, count(*) OVER alike AS entries, receitataxas
FROM fact WINDOW alike AS (PARTITION BY idbarco, idcondutor, idorigem, datapartida, datachegada)
QUALIFY idviagem > first_idviagem"""

SHARED_NATURAL_KEYS = f"WITH {ERP}" + " UNION ALL ".join(f"""
    (SELECT '{dimension.name}' AS dimension, {dimension.key} AS member_id,
            max({dimension.key}) OVER alike AS winner_id, count(*) OVER alike AS candidates
     FROM erp_{dimension.name} WINDOW alike AS (PARTITION BY {", ".join(dimension.natural_key)})
     QUALIFY member_id < winner_id)""" for dimension in DIMENSIONS)

SKIPPER_IDENTITY_GROUPS = f"""WITH RECURSIVE {HISTORY},
link AS (
    SELECT a.idcondutor AS one, b.idcondutor AS other
    FROM fed_condutor a JOIN fed_condutor b ON lower(trim(a.nomecondutor, ' ')) = lower(trim(b.nomecondutor, ' '))
    WHERE trim(a.nomecondutor, ' ') != ''
      AND (a.idadecondutor = b.idadecondutor
           OR abs(a.idadecondutor::BIGINT - b.idadecondutor) = 1 AND a.tipocertificado = b.tipocertificado)),
reach(idcondutor, reached) AS (
    SELECT idcondutor, idcondutor FROM fed_condutor
    UNION SELECT idcondutor, other FROM reach JOIN link ON one = reached)
SELECT idcondutor, min(reached) AS person_id, count(*) AS group_size FROM reach GROUP BY idcondutor"""
