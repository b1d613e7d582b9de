"""Staging tables: the ERP extract cast to the declared types, before constraints are enforced."""

from pyspark.sql import DataFrame

from voyagemart.plans.erp import Erp
from voyagemart.runtime.concurrency import run_concurrently
from voyagemart.schema import (
    COMPANY,
    DATE,
    MEASURES,
    ORIGIN,
    SHIP,
    SKIPPER,
    VOYAGE_TYPE,
    Dimension,
    Table,
    Tables,
)

# Sentinel date key for a voyage whose arrival date is not in the date dimension.
MISSING_KEY = -1

# The staging table for each dimension. Its columns map to the dimension's columns by position.
STAGED_DIMENSIONS = {
    dimension: Table(name, dict(zip(columns, dimension.columns.values(), strict=True)))
    for dimension, name, columns in (
        (
            DATE,
            "stg_tempo",
            ("id_tempo_seq", "data_completa", "semestre", "ano", "mes", "dia"),
        ),
        (ORIGIN, "stg_localizacao", ("id_localizacao_bk", "nome_porto", "pais")),
        (
            SHIP,
            "stg_barco",
            (
                "id_barco_bk",
                "nome_barco",
                "tamanho",
                "pais",
                "tipo_barco",
                "capacidade_teu",
            ),
        ),
        (
            SKIPPER,
            "stg_condutor",
            ("id_condutor_bk", "nome_condutor", "idade", "sexo", "certificacao"),
        ),
        (
            COMPANY,
            "stg_empresa",
            ("id_empresa_bk", "nome_empresa", "pais_empresa", "email_empresa"),
        ),
        (VOYAGE_TYPE, "stg_tipo_viagem", ("id_tipo_seq", "descricao")),
    )
}

# Maps fact column names to staging column names.
_FACT_COLUMNS = {
    "idviagem": "dd_id_viagem",
    "idbarco": "fk_barco",
    "idorigem": "fk_origem",
    "idcondutor": "fk_condutor",
    "idempresabarco": "fk_empresa",
    "idtempo": "fk_tempo",
    "idtipoviagem": "fk_tipo",
    "receitataxas": "receita_eur",
    "numcontentores": "num_cont",
    "teutotal": "peso_total",
    "numdias": "dias_viagem",
    "contagemviagens": "contagem",
    "loadable": "loadable",
}
_FACT_TYPES = {**MEASURES, "loadable": "boolean"}
STAGED_FACT = Table(
    "stg_fact_viagens",
    {new: _FACT_TYPES.get(old, "bigint") for old, new in _FACT_COLUMNS.items()},
)


def build_staging_tables(erp: Erp) -> dict[str, DataFrame]:
    """Build the seven staging tables, keyed by name. Facts that are not ``loadable`` may have null or orphan keys."""
    voyages, _ = run_concurrently(
        erp.voyages.sparkSession,
        lambda: erp.port_voyages,
        lambda: erp.members(VOYAGE_TYPE),
    )
    members = erp.dimensions()
    extracts = {
        table: members[dimension.name] for dimension, table in STAGED_DIMENSIONS.items()
    }
    candidates = voyages.filter("completed AND ship_found").selectExpr(
        "*", "fate = 'loaded' AS loadable"
    )
    keyed = erp.with_generated_id(
        erp.with_generated_id(candidates, DATE), VOYAGE_TYPE
    ).fillna({DATE.key: MISSING_KEY})
    extracts[STAGED_FACT] = erp.measured_alone(keyed, *MEASURES).selectExpr(
        *_FACT_COLUMNS
    )
    return {
        table.name: table.conform(df.toDF(*table.columns))
        for table, df in extracts.items()
    }


def map_staged_members(staging_tables: Tables, dimension: Dimension) -> DataFrame:
    """Rename a staged dimension's columns to their mart names."""
    return staging_tables[STAGED_DIMENSIONS[dimension].name].toDF(*dimension.columns)


def map_staged_facts(staging_tables: Tables) -> DataFrame:
    """Rename the staged fact columns to the names used by ``Erp.facts``."""
    return staging_tables[STAGED_FACT.name].toDF(*_FACT_COLUMNS)
