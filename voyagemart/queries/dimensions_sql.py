"""DuckDB reference SQL for ``queries.dimensions``."""

from voyagemart.queries.mart_sql import ERP, render_per_dimension
from voyagemart.schema import DIMENSIONS, Dimension

_INITIAL_MEMBERS = render_per_dimension(
    """start_{table} AS (
        FROM suplemento_membros WHERE tabela = '{table}' AND {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY instrucao) = 1)""",
    ", ",
)

LATEST_SHIPS = """
latest AS (
    SELECT idbarco, nomebarco, round(coalesce(tamanhobarco, 0), 2)::DECIMAL(12,2) AS tamanhobarco,
           paisbarco, tipobarco, capacidadeteu, dataextracao, sequencia
    FROM barco_extratos
    QUALIFY row_number() OVER (PARTITION BY idbarco ORDER BY dataextracao DESC, sequencia DESC) = 1)"""


def _key_state_sql(dimension: Dimension) -> str:
    return f"""
    SELECT '{dimension.name}' AS dimension, count(*) AS members,
           (SELECT count(*) FROM (SELECT DISTINCT {", ".join(dimension.natural_key)} FROM erp_{dimension.name}))
               AS natural_keys,
           greatest(max({dimension.key}), 0) AS max_key
    FROM erp_{dimension.name}"""


def _upsert_counts_sql(dimension: Dimension) -> str:
    merge_key = dimension.natural_key[0] if dimension.generated_key else dimension.key
    update_columns = (
        []
        if dimension.generated_key
        else [name for name in dimension.attributes if name != "sexo"]
    )
    match_subquery = f"FROM start_{dimension.name} t WHERE t.{merge_key} IS NOT DISTINCT FROM s.{merge_key}"
    has_changes = (
        " OR ".join(f"t.{name} IS DISTINCT FROM s.{name}" for name in update_columns)
        or "false"
    )
    return f"""
    SELECT '{dimension.name}' AS dimension, (SELECT count(*) FROM start_{dimension.name}) AS rows_before,
           count(*) FILTER (EXISTS ({match_subquery})) AS "matched",
           count(*) FILTER (EXISTS ({match_subquery} AND ({has_changes}))) AS changed,
           count(*) FILTER (NOT EXISTS ({match_subquery})) AS inserted
    FROM erp_{dimension.name} s"""


DIMENSION_KEY_STATE = (
    f"WITH {ERP} {' UNION ALL '.join(map(_key_state_sql, DIMENSIONS))}"
)

SHIP_UPSERT = f"""WITH {ERP}, {LATEST_SHIPS}
SELECT * EXCLUDE (dataextracao, sequencia), if(idbarco IN (SELECT idbarco FROM barco), 'updated', 'inserted') AS action
FROM latest
UNION ALL SELECT *, 'kept' FROM erp_barco WHERE idbarco NOT IN (SELECT idbarco FROM latest)"""

SKIPPER_UPSERT = f"""WITH {_INITIAL_MEMBERS}
SELECT s.idcondutor, s.nomecondutor, s.idadecondutor, if(t.idcondutor IS NULL, 'U', t.sexo) AS sexo,
       s.certificacao AS tipocertificado, if(t.idcondutor IS NULL, 'inserted', 'updated') AS action
FROM condutor s LEFT JOIN start_condutor t ON t.idcondutor = s.idcondutor
UNION ALL
SELECT idcondutor, nomecondutor, idadecondutor, sexo, tipocertificado, 'kept'
FROM start_condutor ANTI JOIN condutor USING (idcondutor)"""

DIMENSIONS_UPSERT = f"""WITH {ERP}, {_INITIAL_MEMBERS}
SELECT *, rows_before + inserted AS rows_after FROM ({" UNION ALL ".join(map(_upsert_counts_sql, DIMENSIONS))})"""
