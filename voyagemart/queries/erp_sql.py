"""DuckDB reference SQL for ``queries.erp``."""

from collections.abc import Sequence

from voyagemart.queries.mart_sql import (
    ERP,
    MART,
    MEASURES,
    OUTPUT_FOREIGN_KEYS,
    VOYAGE_SUMS,
    render_per_dimension,
)
from voyagemart.schema import FOREIGN_KEYS, STAR_TABLES, Table
from voyagemart.sources.inputs import ERP_TABLES


def _column_profile_sql(tables: Sequence[Table], prefix: str = "") -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
            FROM {prefix}{table.name}"""
        for table in tables
        for column in table.columns
    )


DIM_SHIP = f"WITH {ERP} SELECT * FROM erp_barco"
DIM_COMPANY = f"WITH {ERP} SELECT * FROM erp_empresabarco"
DIM_SKIPPER = f"WITH {ERP} SELECT * FROM erp_condutor"
DIM_ORIGIN = f"WITH {ERP} SELECT * FROM erp_localizacaoorigem"
DIM_VOYAGE_TYPE = (
    f"WITH {ERP} SELECT descricaotipoviagem, idtipoviagem FROM erp_tipoviagem"
)

DIM_DATE = f"""WITH {ERP}
SELECT datacompleta, idtempo, semestre, ano, mes, dia, strftime(datacompleta, '%Y-%m-%d') AS date_key FROM erp_tempo"""

VOYAGE_MEASURES = f"WITH {ERP} SELECT idviagem, fee_usd, receitataxas, numcontentores, teutotal, numdias FROM voyage"

# Deliberately join both child tables to verify that the row-count multipliers match the actual join fan-out.
VOYAGE_MEASURES_LEGACY = """
SELECT idviagem, count(DISTINCT t.n) AS fee_rows, count(DISTINCT c.n) AS container_rows,
       round(coalesce(sum(valor), 0) * 0.86, 2)::DECIMAL(28,2) AS receitataxas,
       count(DISTINCT idcontentor) AS numcontentores, coalesce(sum(pesocontentor), 0)::DECIMAL(28,2) AS teutotal
FROM viagem
LEFT JOIN (SELECT *, row_number() OVER () AS n FROM taxas) t ON t.viagem_idviagem = idviagem
LEFT JOIN (SELECT *, row_number() OVER () AS n FROM contentores) c ON c.viagem_idviagem = idviagem
GROUP BY idviagem"""

STAGING_LOAD = f"""WITH {ERP}
SELECT idviagem AS dd_id_viagem, idbarco AS fk_barco, localizacao_idlocalizacao AS fk_origem,
       condutor_idcondutor AS fk_condutor, empresabarco_idempresabarco AS fk_empresa,
       coalesce(idtempo, -1) AS fk_tempo, idtipoviagem AS fk_tipo, receitataxas AS receita_eur,
       numcontentores AS num_cont, teutotal AS peso_total, numdias AS dias_viagem, 1 AS contagem
FROM voyage
JOIN barco ON idbarco = barco_idbarco
JOIN erp_tipoviagem ON descricaotipoviagem IS NOT DISTINCT FROM tipoviagem
LEFT JOIN erp_tempo USING (datacompleta)
WHERE completed AND to_port"""

ERP_MART_BUILD = f"""WITH {MART}
SELECT source_id AS idviagem, {MEASURES}, {OUTPUT_FOREIGN_KEYS}, descricaotipoviagem
FROM full_viagens JOIN erp_tipoviagem ON idtipoviagem = tipoviagem_idtipoviagem WHERE source = 'erp'"""

VOYAGE_PROBLEMS = """
tested AS (
    SELECT idviagem, idbarco, datachegada IS NULL AS no_arrival, datapartida IS NULL AS no_departure,
           idlocalizacao IS NULL AS unknown_origin, idcondutor IS NULL AS unknown_skipper,
           idbarco IS NULL AS unknown_ship, idbarco IS NOT NULL AND idempresabarco IS NULL AS unknown_company,
           abs(receitataxas) >= 100000000 AS revenue_too_large, abs(teutotal) >= 100000000 AS weight_too_large
    FROM voyage
    LEFT JOIN barco ON idbarco = barco_idbarco
    LEFT JOIN empresabarco ON idempresabarco = empresabarco_idempresabarco
    LEFT JOIN condutor ON idcondutor = condutor_idcondutor
    LEFT JOIN localizacao ON idlocalizacao = localizacao_idlocalizacao
    WHERE completed AND to_port),
voyage_problem AS (
    FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (idviagem, idbarco)) INTO NAME problem VALUE applies) WHERE applies)"""

ERP_LOAD_GATE = f"WITH {ERP}, {VOYAGE_PROBLEMS} SELECT idviagem, problem FROM voyage_problem WHERE idbarco IS NOT NULL"

FACT_RELOAD_AND_APPEND = f"""WITH {MART}
SELECT load_number, source_id AS idviagem, idviagens + (load_number - 2) * (SELECT count(*) FROM fact) AS idviagens,
       receitataxas, numcontentores, teutotal, numdias
FROM (SELECT *, unnest([2, 3]) AS load_number FROM full_viagens WHERE source = 'erp')"""

MART_PUBLISH_AND_SCAN = f"""WITH {MART}, erp_viagens AS (FROM full_viagens WHERE source = 'erp')
{_column_profile_sql(STAR_TABLES, "erp_")}"""

ERP_DATABASE_EXTRACT = _column_profile_sql(ERP_TABLES)

WAREHOUSE_DATABASE_EXPORT = (
    f"WITH {ERP} SELECT ano, pais, {VOYAGE_SUMS} FROM fact GROUP BY ano, pais"
)

_INCREMENTAL_TABLES = """
viagem AS (FROM viagem_posterior), taxas AS (FROM taxas_posterior), contentores AS (FROM contentores_posterior),
barco AS (FROM later_ship)"""
_FACT_VALUE_COLUMNS = f"{MEASURES}, {', '.join(FOREIGN_KEYS)}"

# Facts from the initial load and the incremental extract, both keyed against the merged dimensions.
_BOTH_EXTRACTS = f"""{MART},
latest_ship AS (
    SELECT * EXCLUDE (sequencia, dataextracao) FROM barco_extratos
    QUALIFY row_number() OVER (PARTITION BY idbarco ORDER BY dataextracao DESC, sequencia DESC) = 1),
later_ship AS MATERIALIZED (FROM latest_ship UNION ALL FROM barco ANTI JOIN latest_ship USING (idbarco)),
all_dates AS (
    SELECT idtempo, datacompleta FROM erp_tempo
    UNION ALL SELECT (SELECT count(*) FROM erp_tempo) + row_number() OVER (ORDER BY datacompleta), datacompleta
    FROM (WITH {_INCREMENTAL_TABLES}, {ERP} FROM erp_tempo) ANTI JOIN erp_tempo USING (datacompleta)),
all_types AS (
    FROM erp_tipoviagem
    UNION ALL SELECT (SELECT count(*) FROM erp_tipoviagem) + row_number() OVER (ORDER BY tipoviagem NULLS FIRST), *
    FROM (SELECT tipoviagem FROM viagem_posterior EXCEPT SELECT tipoviagem FROM viagem)),
first_fact AS (SELECT source_id AS idviagem, idviagens, {_FACT_VALUE_COLUMNS} FROM full_viagens WHERE source = 'erp'),
later_fact AS (
    SELECT idviagem, {MEASURES}, {render_per_dimension("{key} AS {table}_{key}", ", ")}
    FROM (WITH {_INCREMENTAL_TABLES}, {ERP} SELECT * EXCLUDE (idtempo, idtipoviagem) FROM fact)
    JOIN all_dates USING (datacompleta) JOIN all_types ON descricaotipoviagem IS NOT DISTINCT FROM tipoviagem)"""
_NEXT_ID = """(SELECT count(*) FROM first_fact)
    + row_number() OVER (ORDER BY tempo_idtempo // 32, barco_idbarco, tempo_idtempo, idviagem)"""

ERP_INCREMENTAL_APPEND = f"""WITH {_BOTH_EXTRACTS}
SELECT f.*, datacompleta, descricaotipoviagem, 'Porto - ' || cidade || ' - ' || pais AS nomeporto, nomebarco
FROM (SELECT 1 AS load_number, * FROM first_fact UNION ALL SELECT 2, idviagem, {_NEXT_ID}, {_FACT_VALUE_COLUMNS} FROM later_fact) f
JOIN all_dates ON idtempo = tempo_idtempo
JOIN all_types ON idtipoviagem = tipoviagem_idtipoviagem
JOIN localizacao ON idlocalizacao = localizacaoorigem_idorigem
JOIN later_ship ON idbarco = barco_idbarco"""

ERP_CHANGE_MERGE = f"""WITH {_BOTH_EXTRACTS},
merged AS (
    FROM first_fact ANTI JOIN viagem_posterior USING (idviagem)
    UNION ALL SELECT idviagem, idviagens, {_FACT_VALUE_COLUMNS}
    FROM later_fact JOIN (SELECT idviagem, idviagens FROM first_fact) USING (idviagem)
    UNION ALL SELECT idviagem, {_NEXT_ID}, {_FACT_VALUE_COLUMNS} FROM later_fact ANTI JOIN first_fact USING (idviagem))
SELECT idviagem,
       CASE WHEN idviagem NOT IN (SELECT idviagem FROM viagem_posterior) THEN 'kept'
            WHEN m.idviagens IS NULL THEN 'withdrawn' WHEN f.idviagens IS NULL THEN 'inserted'
            WHEN m = f THEN 'unchanged' ELSE 'updated' END AS action,
       f.idviagens AS previous_idviagens, m.* EXCLUDE (idviagem), descricaotipoviagem,
       (coalesce(m.receitataxas, 0) - coalesce(f.receitataxas, 0))::DECIMAL(28,2) AS revenue_change
FROM merged m FULL JOIN first_fact f USING (idviagem) LEFT JOIN all_types ON idtipoviagem = m.tipoviagem_idtipoviagem"""
