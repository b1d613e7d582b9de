"""DuckDB reference SQL for ``queries.cube``."""

from voyagemart.queries.mart_sql import ERP, FEED, KEYS, MART, REVENUE, VOYAGE_SUMS

# Maps each of the cube's thirteen attributes to its dimension table.
_ATTRIBUTES = {
    **{key: table for table, key in KEYS.items()},
    **dict.fromkeys(("datacompleta", "ano", "semestre", "mes", "dia"), "tempo"),
    **dict.fromkeys(("nomeporto", "pais"), "localizacaoorigem"),
}

_MEASURE_SUMS = """
    coalesce(sum(receitataxas), 0)::DECIMAL(28,2) AS receitataxas,
    coalesce(sum(numcontentores), 0)::BIGINT AS numcontentores, coalesce(sum(teutotal), 0)::DECIMAL(28,2) AS teutotal,
    coalesce(sum(contagemviagens), 0)::BIGINT AS contagemviagens, coalesce(sum(numdias), 0)::BIGINT AS numdias,
    count(*) AS fact_rows"""

STAR_VIEW = f"""WITH {ERP}
SELECT idviagem, datacompleta, ano, semestre, nomeporto, pais, tipoviagem AS descricaotipoviagem, nomebarco, tipobarco,
       nomeempresabarco, nomecondutor, receitataxas, numcontentores, teutotal, numdias
FROM fact"""

ORDERED_MEMBERS = f"WITH {ERP}" + " UNION ALL ".join(
    f"""
    SELECT '{attribute}' AS attribute, row_number() OVER (ORDER BY {attribute} NULLS FIRST) AS ordinal,
           {attribute}::VARCHAR AS member
    FROM (SELECT DISTINCT {attribute} FROM erp_{table})"""
    for attribute, table in _ATTRIBUTES.items()
)

CUBE_TOTALS = f"WITH {MART} SELECT {_MEASURE_SUMS} FROM full_viagens"

CUBE_BY_MONTH_AND_COUNTRY = (
    f"WITH {ERP} SELECT mes, pais, {VOYAGE_SUMS} FROM fact GROUP BY mes, pais"
)

CUBE_SLICE = f"""WITH {ERP}
SELECT idempresabarco, pais, {VOYAGE_SUMS}
FROM fact WHERE semestre = 2 AND ano IN (2023, 2024) AND tipoviagem IN ('carga', 'mista')
GROUP BY idempresabarco, pais"""

CUBE_SUBTOTALS = f"""WITH {ERP}
SELECT grouping(ano) = 1 AS all_years, grouping(pais) = 1 AS all_countries, grouping(tipoviagem) = 1 AS all_types,
       ano, pais, tipoviagem, {VOYAGE_SUMS}
FROM fact GROUP BY CUBE (ano, pais, tipoviagem) HAVING count(*) > 0"""

CUBE_TIME_ROLLUP = f"""WITH {ERP}
SELECT (4 - grouping(ano) - grouping(semestre) - grouping(mes) - grouping(dia))::INT AS depth,
       ano, semestre, mes, dia, {VOYAGE_SUMS}
FROM fact GROUP BY ROLLUP (ano, semestre, mes, dia) HAVING count(*) > 0"""

CUBE_ORIGIN_ROLLUP = f"""WITH {ERP}
SELECT (2 - grouping(pais) - grouping(nomeporto))::INT AS depth, pais, nomeporto, {VOYAGE_SUMS}
FROM fact GROUP BY ROLLUP (pais, nomeporto) HAVING count(*) > 0"""

CUBE_SEMESTER_CROSSTAB = f"""WITH {ERP}
SELECT idorigem, ano, nomeporto,
       (sum(receitataxas) FILTER (mes <= 6))::DECIMAL(28,2) AS revenue_s1,
       nullif(count(*) FILTER (mes <= 6), 0) AS voyages_s1,
       (sum(receitataxas) FILTER (mes > 6))::DECIMAL(28,2) AS revenue_s2,
       nullif(count(*) FILTER (mes > 6), 0) AS voyages_s2,
       sum(receitataxas)::DECIMAL(28,2) AS revenue_year
FROM fact GROUP BY idorigem, ano, nomeporto"""

CUBE_PROCESS = f"WITH {MART}" + " UNION ALL ".join(
    f"""
    SELECT '{attribute}' AS attribute, {attribute}::VARCHAR AS member, {_MEASURE_SUMS}
    FROM counted_viagens JOIN full_{table} ON {KEYS[table]} = {table}_{KEYS[table]}
    WHERE orphan_keys = 0 GROUP BY {attribute}"""
    for attribute, table in _ATTRIBUTES.items()
    if table != "tipoviagem"
)

CUBE_INCREMENTAL_REFRESH = f"""WITH {ERP}, {FEED}
SELECT year(datacompleta)::INT AS ano, month(datacompleta)::INT AS mes, pais, {REVENUE}, count(*) AS voyages,
       CASE WHEN bool_and(in_erp) THEN 'kept' WHEN bool_or(in_erp) THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT datacompleta, pais, receitataxas, true AS in_erp FROM fact
      UNION ALL SELECT datacompleta, pais, receitataxas, false FROM loaded)
GROUP BY 1, 2, 3"""
