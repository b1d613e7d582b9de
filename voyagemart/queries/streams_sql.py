"""DuckDB SQL equivalents of the queries in ``queries.streams`` whose final results are independent of batch order."""

from voyagemart.queries.dimensions_sql import LATEST_SHIPS
from voyagemart.queries.mart_sql import ERP, FEED, REVENUE
from voyagemart.sources.inputs import FEED_FIELDS

STREAM_MONTHLY_REVENUE = f"""WITH {FEED}
SELECT year(datacompleta)::INT AS ano, month(datacompleta)::INT AS mes, pais, {REVENUE}, count(*) AS voyages
FROM loaded GROUP BY 1, 2, 3"""

STREAM_HISTORY_DEDUP = f"""
SELECT min(linha) AS first_linha, max(linha) AS last_linha, count(*) AS copies, nomebarco, datachegada
FROM (SELECT linha, {", ".join(f"coalesce({field}, '') AS {field}" for field in FEED_FIELDS)} FROM historico)
GROUP BY {", ".join(FEED_FIELDS)}"""

STREAM_SHIP_UPSERT = f"""WITH {ERP}, {LATEST_SHIPS}
SELECT * FROM latest
UNION ALL SELECT *, NULL, NULL FROM erp_barco WHERE idbarco NOT IN (SELECT idbarco FROM latest)"""

STREAM_VOYAGE_MEASURES = (
    f"WITH {ERP} SELECT idviagem, receitataxas, numcontentores, teutotal FROM fact"
)
