"""ERP load queries: dimensions, measures, staging, publishing, and database extract and export."""

from pyspark.sql import DataFrame, SparkSession

from voyagemart.functions.dates import iso_date_key
from voyagemart.jobs.databases import copy_to_database, extract_tables
from voyagemart.jobs.erp import (
    CHANGES,
    append_erp,
    build_erp_mart,
    build_erp_mart_strictly,
    select_valid_facts,
    merge_erp,
    stage_erp,
)
from voyagemart.jobs.load import loading
from voyagemart.jobs.warehouse import export_mart
from voyagemart.operators.profile import column_profile
from voyagemart.plans import cube
from voyagemart.plans.changes import read_incremental_extract
from voyagemart.plans.erp import Erp
from voyagemart.plans.measures import with_measures
from voyagemart.plans.staging import STAGED_FACT, build_staging_tables
from voyagemart.plans.star import MartStar
from voyagemart.queries.cube import ERP_MEASURES, counting_voyages
from voyagemart.queries.workspace import (
    create_erp_mart,
    create_mart,
    create_store,
    open_erp,
)
from voyagemart.runtime.concurrency import map_concurrently
from voyagemart.runtime.scratch import Scratch, checkpoint
from voyagemart.schema import (
    COMPANY,
    DATE,
    FACT,
    MEASURES,
    ORIGIN,
    SHIP,
    SKIPPER,
    STAR_TABLES,
    VOYAGE_TYPE,
)
from voyagemart.sources.database import open_database
from voyagemart.sources.inputs import ERP_TABLES, InputFolder

# Output columns for loaded facts: measures and foreign keys. The voyage type key is omitted as its ids are arbitrary.
FACT_COLUMNS = (
    *MEASURES,
    *(dimension.foreign_key for dimension in (DATE, ORIGIN, COMPANY, SKIPPER, SHIP)),
)


def dim_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ships, including unused ones, with size rounded to two decimal places (0 if unknown)."""
    return open_erp(spark, data_dir).members(SHIP)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shipping companies with their source values unchanged."""
    return open_erp(spark, data_dir).members(COMPANY)


def dim_skipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all skippers, with sex defaulted to 'U' because the ERP does not record it."""
    return open_erp(spark, data_dir).members(SKIPPER)


def dim_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origins of all voyages bound for the port, regardless of voyage status."""
    return open_erp(spark, data_dir).members(ORIGIN)


def dim_voyage_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct types across all voyages, with surrogate keys starting at 1."""
    return (
        open_erp(spark, data_dir)
        .members(VOYAGE_TYPE)
        .selectExpr("descricaotipoviagem", "idtipoviagem")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival dates of completed voyages to the port, keyed in date order, with calendar attributes."""
    dates = open_erp(spark, data_dir).members(DATE)
    return dates.selectExpr(
        "datacompleta",
        "* EXCEPT (datacompleta)",
        f"{iso_date_key('datacompleta')} AS date_key",
    )


def voyage_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fees, revenue, container count, weight and duration per voyage, regardless of status or destination."""
    erp = open_erp(spark, data_dir)
    measures = with_measures(erp.voyages, erp.tables, erp.rules)
    return measures.selectExpr(
        "idviagem", "fee_usd", "receitataxas", "numcontentores", "teutotal", "numdias"
    )


def voyage_measures_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy measures per voyage, which are inflated by join fan-out between fees and containers."""
    erp = open_erp(spark, data_dir)
    return with_measures(erp.voyages, erp.tables, erp.rules).selectExpr(
        "idviagem",
        "fee_rows",
        "container_rows",
        "legacy_revenue AS receitataxas",
        "numcontentores",
        "legacy_weight AS teutotal",
    )


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven staging tables and return the staged facts, with date key -1 for unmatched arrival dates."""
    staging = Scratch(spark, "staging")
    return stage_erp(Erp(InputFolder(spark, data_dir), keep=staging.keep), staging)[
        STAGED_FACT.name
    ].drop("loadable")


def erp_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the ERP and return its facts, one per completed voyage to the port."""
    mart = build_erp_mart(create_mart(spark), InputFolder(spark, data_dir))
    facts = MartStar(mart).facts("source_id", *FACT_COLUMNS, "descricaotipoviagem")
    return facts.withColumnRenamed("source_id", "idviagem")


def erp_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incremental extract to the ERP mart and return all facts with load number and dimension labels."""
    mart = append_erp(
        create_erp_mart(spark, data_dir),
        read_incremental_extract(InputFolder(spark, data_dir)),
    )
    label_columns = ("datacompleta", "descricaotipoviagem", "nomeporto", "nomebarco")
    facts = MartStar(mart).facts(
        "load_number", "source_id", *FACT.columns, *label_columns
    )
    return facts.withColumnRenamed("source_id", "idviagem")


def erp_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incremental extract into the ERP mart and return the merge action for each current or deleted fact."""
    mart = merge_erp(
        create_erp_mart(spark, data_dir),
        read_incremental_extract(InputFolder(spark, data_dir)),
    )
    facts = MartStar(mart).facts("source_id", *FACT.columns, "descricaotipoviagem")
    return facts.join(mart.read(CHANGES), "source_id", "full").selectExpr(
        "source_id AS idviagem",
        "coalesce(action, 'kept') AS action",
        f"IF(action IS NULL, {FACT.key}, previous_idviagens) AS previous_idviagens",
        *FACT.columns,
        "descricaotipoviagem",
        "coalesce(revenue_change, 0) AS revenue_change",
    )


def erp_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict ERP load and return its validation errors. The mart is published only if there are none."""
    return build_erp_mart_strictly(
        create_mart(spark), InputFolder(spark, data_dir)
    ).problems


def fact_reload_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the same facts twice, append them once, and return the resulting rows with their load numbers."""
    mart = create_mart(spark)
    with Scratch(spark, "staging") as staging:
        facts = staging.keep(
            select_valid_facts(
                build_staging_tables(
                    Erp(InputFolder(spark, data_dir), keep=staging.keep)
                )
            )
        )
        for reload in (True, True, False):
            with loading(mart, "fact load") as load:
                load.load_facts(facts, reload, in_source_order=False)
    return mart.current()[FACT.name].selectExpr(
        "load_number",
        "source_id AS idviagem",
        FACT.key,
        "receitataxas",
        "numcontentores",
        "teutotal",
        "numdias",
    )


def mart_publish_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ERP mart, republish it to the same location, and profile every column through its views."""
    build_erp_mart(
        create_erp_mart(spark, data_dir), InputFolder(spark, data_dir), stage=False
    ).create_views("mart_")
    return column_profile(
        {table.name: spark.table(f"mart_{table.name}") for table in STAR_TABLES},
        STAR_TABLES,
    )


def erp_database_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial ERP extract: copy the tables to a database, extract them and profile the result.

    This overwrites tables, so it uses the database configured as 'rehearsal', never the ERP database.
    """
    inputs = InputFolder(spark, data_dir)
    with open_database(spark, "rehearsal") as database:
        map_concurrently(
            spark,
            lambda table: copy_to_database(database, table, inputs[table.name]),
            ERP_TABLES,
        )
        extract = extract_tables(database, create_store(spark, "erp-extract"))
    return column_profile(extract, ERP_TABLES)


def warehouse_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ERP mart to the 'warehouse' database, read it back and aggregate by year and country."""
    with open_database(spark, "warehouse") as warehouse:
        export_mart(
            create_erp_mart(spark, data_dir).current(),
            warehouse,
            definitions=create_store(spark, "definitions"),
        )
        exported = MartStar(
            {table.name: warehouse.scan(table) for table in (FACT, DATE, ORIGIN)}
        )
        return checkpoint(
            counting_voyages(cube.browse(exported, ["ano", "pais"], ERP_MEASURES))
        )
