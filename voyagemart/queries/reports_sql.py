"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``queries.reports``."""

from voyagemart.queries.mart_sql import ERP, MART, REVENUE, render_per_dimension

REVENUE_BY_ORIGIN_COUNTRY = (
    f"WITH {ERP} SELECT pais, {REVENUE}, count(*) AS voyages FROM fact GROUP BY pais"
)

CONSOLIDATED_REVENUE_BY_COUNTRY = f"""WITH {MART}
SELECT idorigem IS NOT NULL AS origin_known, pais,
       coalesce(sum(receitataxas) FILTER (source = 'erp'), 0)::DECIMAL(28,2) AS erp_revenue,
       coalesce(sum(receitataxas) FILTER (source = 'history'), 0)::DECIMAL(28,2) AS history_revenue,
       coalesce(sum(receitataxas) FILTER (source = 'supplement'), 0)::DECIMAL(28,2) AS supplement_revenue,
       coalesce(sum(receitataxas), 0)::DECIMAL(28,2) AS revenue, count(*) AS fact_rows
FROM full_viagens LEFT JOIN full_localizacaoorigem ON idorigem = localizacaoorigem_idorigem
GROUP BY 1, 2"""

FINANCE_BY_VOYAGE_TYPE = f"""WITH {ERP}
SELECT tipoviagem, count(*) AS voyages, {REVENUE}, sum(receitataxas)::DOUBLE / count(*) AS revenue_per_voyage,
       sum(receitataxas)::DOUBLE / nullif((SELECT sum(receitataxas) FROM fact), 0)::DOUBLE AS revenue_share
FROM fact GROUP BY tipoviagem"""

REVENUE_YEAR_OVER_YEAR = f"""WITH {ERP},
monthly AS (SELECT pais, ano, mes, {REVENUE} FROM fact GROUP BY pais, ano, mes)
SELECT m.*, (sum(m.revenue) OVER (PARTITION BY m.pais, m.ano ORDER BY m.mes))::DECIMAL(28,2) AS revenue_ytd,
       p.revenue AS revenue_prior_year, (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth
FROM monthly m LEFT JOIN monthly p ON p.pais IS NOT DISTINCT FROM m.pais AND p.ano = m.ano - 1 AND p.mes = m.mes"""

TOP_SHIPS_PER_COMPANY = f"""WITH {ERP}
SELECT idempresabarco, ano,
       (row_number() OVER (PARTITION BY idempresabarco, ano ORDER BY sum(receitataxas) DESC, idbarco))::INT AS place,
       idbarco, nomebarco, {REVENUE}, count(*) AS voyages
FROM fact GROUP BY idempresabarco, ano, idbarco, nomebarco QUALIFY place <= 3"""

SHIP_REVENUE_CONCENTRATION = f"""WITH {ERP}
SELECT idbarco, row_number() OVER ranking AS place, revenue,
       (sum(revenue) OVER ranking)::DECIMAL(28,2) AS running_revenue,
       (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS running_share
FROM (SELECT idbarco, {REVENUE} FROM fact GROUP BY idbarco)
WINDOW ranking AS (ORDER BY revenue DESC, idbarco)"""

TRIP_DURATION = f"""WITH {ERP}
SELECT breakdown, member, count(*) AS voyages, sum(numdias)::BIGINT AS total_days, min(numdias) AS min_days,
       max(numdias) AS max_days, sum(numdias)::DOUBLE / count(*) AS mean_days,
       list(numdias ORDER BY numdias)[(count(*) + 1) // 2] AS median_days,
       list(numdias ORDER BY numdias)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT numdias, unnest(['origin', 'type', 'month']) AS breakdown,
             unnest([idorigem::VARCHAR, tipoviagem, strftime(datacompleta, '%Y-%m')]) AS member
      FROM fact)
GROUP BY breakdown, member"""

TRIP_DURATION_OUTLIERS = f"""WITH {ERP},
quartiles AS (
    SELECT idorigem, quantile_disc(numdias, 0.25) AS q1_days, quantile_disc(numdias, 0.75) AS q3_days
    FROM fact GROUP BY idorigem)
SELECT idviagem, idorigem, numdias, q1_days, q3_days,
       CASE WHEN numdias < 0 THEN 'negative' WHEN numdias < q1_days - 1.5 * (q3_days - q1_days) THEN 'short'
            WHEN numdias > q3_days + 1.5 * (q3_days - q1_days) THEN 'long' END AS reason
FROM fact JOIN quartiles USING (idorigem) WHERE reason IS NOT NULL"""

FLEET_ACTIVITY = f"""WITH {ERP}
SELECT breakdown, member_id, count(*) AS voyages, count(DISTINCT idbarco) AS ships,
       sum(numdias)::BIGINT AS days_at_sea, sum(numcontentores)::BIGINT AS containers,
       sum(teutotal)::DECIMAL(28,2) AS weight
FROM (SELECT *, unnest(['company', 'ship', 'skipper']) AS breakdown,
             unnest([idempresabarco, idbarco, idcondutor]) AS member_id
      FROM fact)
GROUP BY breakdown, member_id"""

SHIP_RETURN_INTERVALS = f"""WITH {ERP}
SELECT idviagem, idbarco, datachegada, row_number() OVER calls AS visit, lag(idviagem) OVER calls AS previous_idviagem,
       (datachegada - lag(datachegada) OVER calls)::INT AS days_since_previous,
       (datapartida - lag(datachegada) OVER calls)::INT AS turnaround_days
FROM fact WINDOW calls AS (PARTITION BY idbarco ORDER BY datachegada, idviagem)"""

VOYAGES_AT_SEA_DAILY = f"""WITH {ERP}
SELECT sea_day, count(*) AS voyages, count(DISTINCT idbarco) AS ships, sum(numcontentores)::BIGINT AS containers,
       count(*) FILTER (sea_day = datachegada) AS arrivals
FROM (SELECT idbarco, numcontentores, datachegada, datapartida + unnest(range(numdias + 1))::INT AS sea_day FROM fact)
GROUP BY sea_day"""

SKIPPER_DOUBLE_BOOKINGS = """
WITH sailed AS (FROM viagem WHERE lower(status) = 'concluida' AND datapartida < datachegada)
SELECT a.idviagem, a.condutor_idcondutor AS idcondutor, count(*) AS overlapping,
       count(*) FILTER (a.barco_idbarco IS DISTINCT FROM b.barco_idbarco) AS other_ship
FROM sailed a
JOIN sailed b ON a.condutor_idcondutor = b.condutor_idcondutor AND a.idviagem != b.idviagem
             AND a.datapartida < b.datachegada AND b.datapartida < a.datachegada
GROUP BY 1, 2"""

LEGS_TO_PORT = f"""WITH RECURSIVE {ERP},
route AS (
    SELECT a.idlocalizacao AS origin, b.idlocalizacao AS destination, min(numdias) AS days
    FROM voyage
    JOIN localizacao a ON a.idlocalizacao = localizacao_idlocalizacao
    JOIN localizacao b ON b.idlocalizacao = localizacao_idlocalizacao1
    WHERE completed AND numdias >= 0 GROUP BY 1, 2),
best(harbour, legs, fewest_days) USING KEY (harbour) AS (
    SELECT idlocalizacao, 0, 0::BIGINT FROM port
    UNION ALL
    SELECT origin, least(min(next.legs) + 1, min(known.legs)),
           least(min(next.fewest_days + route.days), min(known.fewest_days))
    FROM route JOIN best next ON next.harbour = destination LEFT JOIN recurring.best known ON known.harbour = origin
    WHERE known.harbour IS NULL OR next.legs + 1 < known.legs OR next.fewest_days + route.days < known.fewest_days
    GROUP BY origin)
SELECT idlocalizacao, legs, fewest_days FROM localizacao LEFT JOIN best ON harbour = idlocalizacao"""

STORAGE_PROJECTION = f"""WITH {ERP},
members(table_name, row_count, logical_bytes) AS (
    SELECT 'tempo', count(*), 28 * count(*) FROM erp_tempo
    UNION ALL SELECT 'localizacaoorigem', count(*), sum(8 + strlen(concat(nomeporto, pais))) FROM erp_localizacaoorigem
    UNION ALL SELECT 'barco', count(*), sum(20 + strlen(concat(nomebarco, paisbarco, tipobarco))) FROM erp_barco
    UNION ALL SELECT 'condutor', count(*), sum(12 + strlen(concat(nomecondutor, sexo, tipocertificado)))
              FROM erp_condutor
    UNION ALL SELECT 'empresabarco', count(*), sum(8 + strlen(concat(nomeempresabarco, paisempresa, emailempresa)))
              FROM erp_empresabarco
    UNION ALL SELECT 'tipoviagem', count(*), sum(8 + strlen(concat(descricaotipoviagem))) FROM erp_tipoviagem),
facts AS (
    SELECT years_ahead, n + coalesce(years_ahead * n // span, 0) AS row_count
    FROM (SELECT count(*) AS n, max(ano) - min(ano) + 1 AS span, unnest(range(6))::INT AS years_ahead FROM fact))
SELECT table_name, unnest(range(6))::INT AS years_ahead, row_count, coalesce(logical_bytes, 0)::BIGINT AS logical_bytes
FROM members
UNION ALL SELECT 'viagens', years_ahead, row_count, 84 * row_count FROM facts"""

DASHBOARD_RECONCILIATION = f"""WITH {MART},
scoped AS (
    {render_per_dimension("SELECT '{table}' AS scope, {table}_{key} IN (SELECT {key} FROM full_{table}) AS shown, *"
                   " FROM counted_viagens")}
    UNION ALL SELECT 'all', orphan_keys = 0, * FROM counted_viagens)
SELECT scope, shown, coalesce(sum(receitataxas), 0)::DECIMAL(28,2) AS receitataxas,
       coalesce(sum(numcontentores), 0)::BIGINT AS numcontentores,
       coalesce(sum(teutotal), 0)::DECIMAL(28,2) AS teutotal,
       coalesce(sum(contagemviagens), 0)::BIGINT AS contagemviagens, coalesce(sum(numdias), 0)::BIGINT AS numdias,
       count(idviagens) AS fact_rows
FROM (SELECT *, unnest([true, false]) AS shown FROM unnest([{render_per_dimension("'{table}'", ", ")}, 'all']) s(scope))
LEFT JOIN scoped USING (scope, shown) GROUP BY ALL"""
