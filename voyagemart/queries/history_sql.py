"""DuckDB reference SQL for ``queries.history``. Raw file parsing is tested against Python's csv module."""

from voyagemart.queries.mart_sql import (
    FEED,
    HISTORY,
    MART,
    MEASURES,
    OUTPUT_FOREIGN_KEYS,
    render_per_dimension,
)

HISTORY_VALIDATE = f"""WITH {FEED}
SELECT linha, outcome, idadecondutor, capacidadeteu, datacompleta AS datachegada FROM judged"""

HISTORY_PARSE_MEASURES = f"WITH {FEED} SELECT linha, receitataxas, numcontentores, teutotal, numdias FROM judged"

SKIPPER_KEY_LOOKUP = f"""WITH {FEED}
SELECT linha, max(idcondutor) AS idcondutor, count(idcondutor) AS candidates
FROM accepted a
LEFT JOIN condutor c ON c.nomecondutor = a.nomecondutor AND c.idadecondutor = a.idadecondutor
                    AND c.certificacao = a.tipocertificado AND a.sexo = 'U'
GROUP BY linha"""

HISTORY_NEW_SKIPPERS = f"WITH {HISTORY} SELECT * FROM new_condutor"

HISTORY_NEW_SHIPS = f"""WITH {HISTORY}
SELECT idbarco, nomebarco, tamanhobarco, paisbarco, tipobarco, capacidadeteu, first_linha, feed_rows FROM new_barco"""

HISTORY_NEW_ORIGINS = f"WITH {HISTORY} SELECT * FROM new_localizacaoorigem"

HISTORY_NEW_ORIGINS_LEGACY = f"""WITH {HISTORY},
added AS (
    SELECT nomeporto, pais, min(linha) AS first_linha
    FROM accepted a
    WHERE NOT EXISTS (FROM erp_localizacaoorigem o WHERE o.nomeporto = a.cidade AND o.pais = a.pais)
    GROUP BY cidade, pais, nomeporto)
SELECT (SELECT greatest(max(o.idorigem), 0) FROM erp_localizacaoorigem o)
           + row_number() OVER (ORDER BY first_linha) AS idorigem,
       nomeporto, pais, first_linha,
       (SELECT max(o.idorigem) FROM erp_localizacaoorigem o
        WHERE o.nomeporto = a.nomeporto AND o.pais = a.pais) AS duplicate_of
FROM added a"""

HISTORY_NEW_DATES = f"WITH {HISTORY} SELECT * EXCLUDE (feed_rows) FROM new_tempo"

DEFAULT_MEMBERS = f"""WITH {HISTORY}
SELECT 'empresabarco' AS dimension, 'Empresa Desconhecida' AS label, count(*) > 0 AS created,
       max(idempresabarco) AS new_id, (SELECT count(*) FROM fed_empresabarco) AS members_after
FROM new_empresabarco
UNION ALL
SELECT 'tipoviagem', 'Viagem CSV', count(*) > 0, max(idtipoviagem), (SELECT count(*) FROM fed_tipoviagem)
FROM new_tipoviagem"""

HISTORY_INGEST = f"""WITH {MART}
SELECT source_id AS linha, idviagens, {MEASURES}, {OUTPUT_FOREIGN_KEYS}, 'Viagem CSV' AS descricaotipoviagem
FROM full_viagens WHERE source = 'history'"""

HISTORY_ATOMIC_APPEND = f"""WITH {FEED},
files AS (
    SELECT ficheiro, count(*) FILTER (outcome != 'other_destination') AS port_rows,
           count(*) FILTER (outcome IN ('bad_age', 'bad_capacity')) AS bad_rows,
           count(*) FILTER (outcome IN ('loaded', 'bad_arrival') AND (
               length(nomecondutor) > 27 OR length(sexo) > 3 OR length(tipocertificado) > 18 OR length(nomebarco) > 20
               OR length(tipobarco) > 19 OR length(pais) > 16 OR length(nomeporto) > 60)) AS wide_rows,
           count(*) FILTER (outcome = 'loaded') AS facts,
           coalesce(sum(receitataxas) FILTER (outcome = 'loaded'), 0) AS revenue
    FROM judged GROUP BY ficheiro)
SELECT ficheiro, port_rows, bad_rows, wide_rows, bad_rows + wide_rows = 0 AS published,
       if(published, facts, 0) AS facts_added, if(published, revenue, 0)::DECIMAL(28,2) AS revenue_added
FROM files"""

HISTORY_REPLAY = f"""WITH {HISTORY},
sizes AS (SELECT (SELECT count(*) FROM fact) AS erp, count(*) AS feed FROM loaded)
SELECT 'viagens' AS table_name, erp AS rows_before, erp + feed AS rows_first, erp + 2 * feed AS rows_second,
       nullif(erp + 2 * feed, 0) AS max_key
FROM sizes
UNION ALL
{render_per_dimension("SELECT '{table}', (SELECT count(*) FROM erp_{table}), count(*), count(*), max({key}) FROM fed_{table}")}
"""
