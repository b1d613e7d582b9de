"""DuckDB CTEs for the ERP, history and supplement loads, shared by the other ``*_sql`` modules.

Each rule is implemented as simply as possible, even if that requires global sorts or pairwise
joins. The CTEs provide an independent check of the Spark jobs and are only suitable for small datasets.
"""

# Maps each dimension table to its key column. ``erp_<table>``, ``fed_<table>`` and ``full_<table>``
# hold its members after the ERP, history and supplement loads, respectively.
KEYS = {
    "tempo": "idtempo",
    "localizacaoorigem": "idorigem",
    "barco": "idbarco",
    "condutor": "idcondutor",
    "empresabarco": "idempresabarco",
    "tipoviagem": "idtipoviagem",
}


def render_per_dimension(template: str, separator: str = " UNION ALL ") -> str:
    """Render ``template`` with each dimension's ``table`` and ``key``, and join the results with ``separator``."""
    return separator.join(
        template.format(table=table, key=key) for table, key in KEYS.items()
    )


CALENDAR = """
    if(month(datacompleta) <= 6, 1, 2) AS semestre, year(datacompleta)::INT AS ano,
    month(datacompleta)::INT AS mes, day(datacompleta)::INT AS dia"""

ERP = f"""
port AS (SELECT idlocalizacao FROM localizacao WHERE lower(cidade) LIKE '%figfoz%' AND lower(pais) = 'portugal'),
voyage AS (
    SELECT v.*, datachegada AS datacompleta, (datachegada - datapartida)::INT AS numdias,
           coalesce(lower(status) = 'concluida', false) AS completed,
           coalesce(localizacao_idlocalizacao1 IN (FROM port), false) AS to_port,
           coalesce(t.n, 0) AS fee_rows, coalesce(t.usd, 0)::DECIMAL(18,2) AS fee_usd,
           round(coalesce(t.usd, 0) * 0.86, 2)::DECIMAL(18,2) AS receitataxas,
           coalesce(c.n, 0) AS container_rows, coalesce(c.ids, 0) AS numcontentores,
           coalesce(c.tonnes, 0)::DECIMAL(18,2) AS teutotal,
           round(coalesce(t.usd, 0) * coalesce(c.n, 1) * 0.86, 2)::DECIMAL(28,2) AS legacy_revenue,
           (coalesce(c.tonnes, 0) * coalesce(t.n, 1))::DECIMAL(28,2) AS legacy_weight
    FROM viagem v
    LEFT JOIN (SELECT viagem_idviagem AS id, count(*) AS n, sum(valor) AS usd FROM taxas GROUP BY 1) t
           ON t.id = idviagem
    LEFT JOIN (SELECT viagem_idviagem AS id, count(*) AS n, count(DISTINCT idcontentor) AS ids,
                      sum(pesocontentor) AS tonnes
               FROM contentores GROUP BY 1) c ON c.id = idviagem),
erp_tempo AS (
    SELECT row_number() OVER (ORDER BY datacompleta) AS idtempo, datacompleta, {CALENDAR}
    FROM (SELECT DISTINCT datacompleta FROM voyage WHERE completed AND to_port AND datacompleta IS NOT NULL)),
erp_localizacaoorigem AS (
    SELECT idlocalizacao AS idorigem, 'Porto - ' || cidade || ' - ' || pais AS nomeporto, pais
    FROM localizacao WHERE idlocalizacao IN (SELECT localizacao_idlocalizacao FROM voyage WHERE to_port)),
erp_barco AS (
    SELECT idbarco, nomebarco, round(coalesce(tamanhobarco, 0), 2)::DECIMAL(12,2) AS tamanhobarco,
           paisbarco, tipobarco, capacidadeteu
    FROM barco),
erp_condutor AS (
    SELECT idcondutor, nomecondutor, idadecondutor, 'U' AS sexo, certificacao AS tipocertificado FROM condutor),
erp_empresabarco AS (
    SELECT idempresabarco, nomeempresabarco, paisempresabarco AS paisempresa, emailempresabarco AS emailempresa
    FROM empresabarco),
erp_tipoviagem AS (
    SELECT row_number() OVER (ORDER BY tipoviagem NULLS FIRST) AS idtipoviagem, tipoviagem AS descricaotipoviagem
    FROM (SELECT DISTINCT tipoviagem FROM viagem)),
fact AS (
    SELECT v.*, 1 AS contagemviagens, idtempo, semestre, ano, mes, dia, idtipoviagem, idbarco, nomebarco, tipobarco,
           idempresabarco, nomeempresabarco, idcondutor, nomecondutor, idlocalizacao AS idorigem, cidade, pais,
           'Porto - ' || cidade || ' - ' || pais AS nomeporto
    FROM voyage v
    JOIN barco ON idbarco = barco_idbarco
    JOIN empresabarco ON idempresabarco = empresabarco_idempresabarco
    JOIN condutor ON idcondutor = condutor_idcondutor
    JOIN localizacao ON idlocalizacao = localizacao_idlocalizacao
    JOIN erp_tempo USING (datacompleta)
    JOIN erp_tipoviagem ON descricaotipoviagem IS NOT DISTINCT FROM tipoviagem
    WHERE completed AND to_port AND datapartida IS NOT NULL)"""


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS INT) END"


def _parse_date_sql(expr: str) -> str:
    is_valid = f"regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {expr} NOT LIKE '%/0000'"
    return f"CASE WHEN {is_valid} THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"


def _parse_decimal_sql(expr: str) -> str:
    is_valid = f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    # Truncate to 18 decimal places because DuckDB's precision is limited. The parser tests cover longer values.
    truncated = rf"regexp_replace(trim({expr}), '([.][0-9]{{18}})[0-9]+$', '\1')"
    return f"CASE WHEN {is_valid} THEN try_cast({truncated} AS DECIMAL(30,18)) END"


FEED = f"""
parsed AS (
    SELECT linha, ficheiro, h AS raw, contains(cidade_destino, 'Figueira') AND pais_destino = 'Portugal' AS to_port,
           coalesce(nomecondutor, '') AS nomecondutor, {_parse_integer_sql("idadecondutor")} AS idadecondutor,
           coalesce(sexo, '') AS sexo, coalesce(certificacao, '') AS tipocertificado,
           coalesce(nomebarco, '') AS nomebarco, coalesce(tipobarco, '') AS tipobarco,
           if(coalesce(capacidadeteu, '') = '', 0, {_parse_integer_sql("capacidadeteu")}) AS capacidadeteu,
           coalesce(cidade_origem, '') AS cidade, coalesce(pais_origem, '') AS pais,
           concat('Porto - ', cidade_origem, ' - ', pais_origem) AS nomeporto,
           {_parse_date_sql("datachegada")} AS datacompleta, {_parse_date_sql("datapartida")} AS datapartida,
           {_parse_decimal_sql("replace(replace(taxa, '.', ''), ',', '.')")} AS taxa,
           {_parse_integer_sql("numerocontentares")} AS numerocontentares, {_parse_decimal_sql("replace(peso, ',', '.')")} AS peso
    FROM historico h),
judged AS (
    SELECT *, coalesce(round(taxa * 0.86, 2), 0)::DECIMAL(18,2) AS receitataxas,
           coalesce(numerocontentares, 0)::BIGINT AS numcontentores,
           coalesce(round(peso, 2), 0)::DECIMAL(18,2) AS teutotal,
           1 AS contagemviagens, coalesce(datacompleta - datapartida, 0)::INT AS numdias,
           CASE WHEN to_port IS NOT TRUE THEN 'other_destination' WHEN idadecondutor IS NULL THEN 'bad_age'
                WHEN capacidadeteu IS NULL THEN 'bad_capacity' WHEN datacompleta IS NULL THEN 'bad_arrival'
                ELSE 'loaded' END AS outcome
    FROM parsed),
accepted AS (FROM judged WHERE outcome IN ('loaded', 'bad_arrival')),
loaded AS (FROM judged WHERE outcome = 'loaded')"""


def _feed_members_cte(
    table: str, natural_key: str, source_cte: str, extra_columns: str = ""
) -> str:
    key = KEYS[table]
    return f"""
new_{table} AS (
    SELECT (SELECT greatest(max({key}), 0) FROM erp_{table}) + row_number() OVER (ORDER BY min(linha)) AS {key},
           {natural_key}, {extra_columns} min(linha) AS first_linha, count(*) AS feed_rows
    FROM {source_cte} ANTI JOIN erp_{table} USING ({natural_key}) GROUP BY {natural_key}),
fed_{table} AS (FROM erp_{table} UNION ALL BY NAME SELECT * EXCLUDE (first_linha, feed_rows) FROM new_{table}),
ids_{table} AS (SELECT {natural_key}, max({key}) AS {key} FROM fed_{table} GROUP BY ALL)"""


def _placeholder_cte(table: str, columns: str, values: str) -> str:
    key = KEYS[table]
    return f"""
new_{table} AS (
    SELECT (SELECT greatest(max({key}), 0) + 1 FROM erp_{table}) AS {key}, *
    FROM (VALUES ({values})) wanted({columns}) ANTI JOIN erp_{table} USING ({columns})),
fed_{table} AS (FROM erp_{table} UNION ALL BY NAME FROM new_{table}),
ids_{table} AS (SELECT max({key}) FROM fed_{table} JOIN (VALUES ({values})) wanted({columns}) USING ({columns}))"""


HISTORY = f"""{ERP}, {FEED},
{_feed_members_cte("tempo", "datacompleta", "loaded", CALENDAR + ",")},
{_feed_members_cte("localizacaoorigem", "nomeporto, pais", "accepted")},
{_feed_members_cte("barco", "nomebarco, tipobarco, capacidadeteu", "accepted",
               "0::DECIMAL(12,2) AS tamanhobarco, 'Desconhecido' AS paisbarco,")},
{_feed_members_cte("condutor", "nomecondutor, idadecondutor, sexo, tipocertificado", "accepted")},
{_placeholder_cte("empresabarco", "nomeempresabarco, paisempresa, emailempresa", "'Empresa Desconhecida', 'N/A', 'N/A'")},
{_placeholder_cte("tipoviagem", "descricaotipoviagem", "'Viagem CSV'")},
history_fact AS (
    SELECT *, (FROM ids_empresabarco) AS idempresabarco, (FROM ids_tipoviagem) AS idtipoviagem
    FROM loaded
    JOIN ids_tempo USING (datacompleta)
    JOIN ids_localizacaoorigem USING (nomeporto, pais)
    JOIN ids_barco USING (nomebarco, tipobarco, capacidadeteu)
    JOIN ids_condutor USING (nomecondutor, idadecondutor, sexo, tipocertificado))"""

MEASURES = "receitataxas, numcontentores, teutotal, contagemviagens, numdias"
_FOREIGN_KEY_ALIASES = render_per_dimension("{key} AS {table}_{key}", ", ")

SUPPLEMENT_MEMBER_CTE = f"""
stated_member AS (
    SELECT *, CASE tabela {render_per_dimension("WHEN '{table}' THEN {key}", " ")} END AS member_id,
           coalesce(tabela IN ({render_per_dimension("'{table}'", ", ")}), false) AS known_table
    FROM suplemento_membros)"""

MART = f"""{HISTORY}, {SUPPLEMENT_MEMBER_CTE},
checked_member AS (
    SELECT *, CASE
        WHEN NOT known_table THEN 'unknown_table'
        WHEN member_id IS NULL THEN 'null_key'
        WHEN CASE tabela
            WHEN 'localizacaoorigem' THEN length(nomeporto) > 60 OR length(pais) > 16
            WHEN 'barco' THEN length(nomebarco) > 20 OR abs(tamanhobarco) >= 100000000
                              OR length(paisbarco) > 16 OR length(tipobarco) > 19
            WHEN 'condutor' THEN length(nomecondutor) > 27 OR length(sexo) > 3 OR length(tipocertificado) > 18
            WHEN 'empresabarco' THEN length(nomeempresabarco) > 20 OR length(paisempresa) > 18
                                     OR length(emailempresa) > 33
            WHEN 'tipoviagem' THEN length(descricaotipoviagem) > 13 END THEN 'too_wide' END AS defect
    FROM stated_member),
taken(tabela, member_id) AS ({render_per_dimension("SELECT '{table}', {key} FROM fed_{table}")}),
member_statement AS (
    SELECT *, CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN EXISTS (FROM taken t WHERE t.tabela = s.tabela AND t.member_id = s.member_id)
          OR row_number() OVER (PARTITION BY tabela, member_id, defect ORDER BY instrucao) > 1 THEN 'duplicate_key'
        ELSE 'loaded' END AS outcome
    FROM checked_member s),
{render_per_dimension('''full_{table} AS (
    FROM fed_{table} UNION ALL BY NAME FROM member_statement WHERE tabela = '{table}' AND outcome = 'loaded')''', ",")},
fact_statement AS (
    SELECT *, CASE WHEN {render_per_dimension("{table}_{key} IS NULL", " OR ")} THEN 'null_key'
                   WHEN abs(receitataxas) >= 100000000 OR abs(teutotal) >= 100000000 THEN 'too_wide'
                   ELSE 'loaded' END AS outcome
    FROM suplemento_viagens),
full_viagens AS (
    SELECT * EXCLUDE (place), row_number() OVER (ORDER BY source, place) AS idviagens
    FROM (
        SELECT 'erp' AS source, idviagem AS source_id, {MEASURES}, {_FOREIGN_KEY_ALIASES},
               row_number() OVER (ORDER BY idtempo // 32, idbarco, idtempo, idviagem) AS place
        FROM fact
        UNION ALL SELECT 'history', linha, {MEASURES}, {_FOREIGN_KEY_ALIASES}, linha FROM history_fact
        UNION ALL SELECT 'supplement', instrucao, {MEASURES}, {render_per_dimension("{table}_{key}", ", ")}, instrucao
        FROM fact_statement WHERE outcome = 'loaded')),
counted_viagens AS (
    SELECT *, {render_per_dimension("({table}_{key} NOT IN (SELECT {key} FROM full_{table}))::INT", " + ")} AS orphan_keys
    FROM full_viagens)"""

# Aggregate expressions for ERP facts: the sums of the four measures and the row count.
VOYAGE_SUMS = """
    sum(receitataxas)::DECIMAL(28,2) AS receitataxas, sum(numcontentores)::BIGINT AS numcontentores,
    sum(teutotal)::DECIMAL(28,2) AS teutotal, sum(numdias)::BIGINT AS numdias, count(*) AS voyages"""
REVENUE = "sum(receitataxas)::DECIMAL(28,2) AS revenue"
OUTPUT_FOREIGN_KEYS = """
    tempo_idtempo, localizacaoorigem_idorigem, empresabarco_idempresabarco, condutor_idcondutor, barco_idbarco"""
