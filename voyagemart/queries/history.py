"""History feed queries: file parsing, row validation, dimension lookups and ingestion."""

from pyspark.sql import DataFrame, SparkSession

from voyagemart.functions.amounts import amount_total, count_total
from voyagemart.functions.sql import exprs, union_all
from voyagemart.jobs.history import (
    FILE_INGESTION_LOG,
    FILE_VALIDATION_RESULTS,
    ingest_history,
    ingest_history_files,
    quarantine_history,
)
from voyagemart.jobs.load import loading
from voyagemart.operators.members import lookup_natural_key
from voyagemart.operators.profile import key_profile
from voyagemart.plans import history
from voyagemart.plans.preview import MartPreview
from voyagemart.plans.star import MartStar
from voyagemart.queries.erp import FACT_COLUMNS
from voyagemart.queries.workspace import create_erp_mart, create_mart, open_erp
from voyagemart.rules import DEFAULT_RULES, LEGACY_RULES, LoadRules
from voyagemart.runtime.scratch import new_scratch_path
from voyagemart.schema import (
    DATE,
    FACT,
    ORIGIN,
    QUARANTINE,
    SHIP,
    SKIPPER,
    STAR_TABLES,
    Dimension,
)
from voyagemart.sources.history_files import land_history_files, read_history_files
from voyagemart.sources.inputs import FEED, FEED_FIELDS, FEED_TEXT, InputFolder


def history_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows and return every row's outcome and parsed age, capacity and arrival date."""
    validated = _read_validated_feed(spark, data_dir)
    with loading(create_mart(spark), "history validation") as load:
        quarantine_history(load, history.with_rejection_reason(validated))
    return validated.selectExpr(
        "linha",
        "outcome",
        "idadecondutor",
        "capacidadeteu",
        "datacompleta AS datachegada",
    )


def history_parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, container count, weight and duration per feed row, defaulting unparseable values to 0."""
    return _read_validated_feed(spark, data_dir).selectExpr(
        "linha", "receitataxas", "numcontentores", "teutotal", "numdias"
    )


def skipper_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accepted feed row's ERP skipper by natural key and return the id and match count."""
    accepted = _read_validated_feed(spark, data_dir).filter(history.IS_ACCEPTED)
    matched = lookup_natural_key(
        accepted, open_erp(spark, data_dir).members(SKIPPER), SKIPPER
    )
    return matched.selectExpr("linha", "idcondutor", "candidates")


def history_new_skippers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed skippers missing from the ERP dimension. The same person at two ages yields two members."""
    return _get_new_members(spark, data_dir, SKIPPER)


def history_new_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed ships missing from the ERP dimension, with a placeholder size and country."""
    return _get_new_members(spark, data_dir, SHIP)


def history_new_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed origins missing from the ERP dimension."""
    return _get_new_members(spark, data_dir, ORIGIN)


def history_new_origins_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origins added by the legacy lookup on raw city name, with the existing member each one duplicates."""
    new_origins = _get_new_members(
        spark, data_dir, ORIGIN, LEGACY_RULES
    ).withColumnRenamed("idorigem", "new_id")
    return lookup_natural_key(
        new_origins, open_erp(spark, data_dir).members(ORIGIN), ORIGIN
    ).selectExpr(
        "new_id AS idorigem",
        "nomeporto",
        "pais",
        "first_linha",
        "idorigem AS duplicate_of",
    )


def history_new_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed arrival dates missing from the ERP dimension, keyed in order of appearance rather than by date."""
    return _get_new_members(spark, data_dir, DATE).drop("feed_rows")


def default_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the placeholder company and voyage type for history facts must be created, and their new ids."""
    placeholders = history.resolve_placeholder_ids(
        open_erp(spark, data_dir).dimensions(tuple(history.PLACEHOLDERS))
    )
    new_id_expr = "IF(created, member_id, NULL) AS new_id"
    return placeholders.selectExpr(
        "dimension", "label", "created", new_id_expr, "members_after"
    )


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the ERP mart and return the appended facts."""
    mart = ingest_history(create_erp_mart(spark, data_dir), _read_feed(spark, data_dir))
    facts = MartStar(mart).facts(
        "source", "source_id", FACT.key, *FACT_COLUMNS, "descricaotipoviagem"
    )
    return (
        facts.filter("source = 'history'")
        .drop("source")
        .withColumnRenamed("source_id", "linha")
    )


def history_atomic_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each history file into the ERP mart atomically and return the outcome per file."""
    mart = ingest_history(
        create_erp_mart(spark, data_dir), _read_feed(spark, data_dir), whole_files=True
    )
    file_totals = (
        mart[FACT.name]
        .filter("source = 'history'")
        .groupBy(*exprs("source_file AS ficheiro"))
        .agg(
            *exprs(
                "count(*) AS facts_added",
                f"{amount_total('receitataxas')} AS revenue_added",
            )
        )
    )
    return (
        mart.read(FILE_VALIDATION_RESULTS)
        .drop("load_number")
        .join(file_totals, "ficheiro", "left")
        .fillna(0)
    )


def history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed twice and return table row counts at each step. Members are reused, but facts are duplicated."""
    mart = create_erp_mart(spark, data_dir)
    feed = _read_feed(spark, data_dir)
    versions = {
        "rows_before": mart.current(),
        "rows_first": ingest_history(mart, feed),
        "rows_second": ingest_history(mart, feed),
    }
    profiles = (
        key_profile(version, STAR_TABLES).selectExpr(
            "table_name", f"row_count AS {name}", "max_key"
        )
        for name, version in versions.items()
    )
    agg_exprs = (f"max({name}) AS {name}" for name in (*versions, "max_key"))
    return union_all(profiles).groupBy("table_name").agg(*exprs(*agg_exprs))


def history_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw text to landing files and parse each into the sixteen feed fields using its own header."""
    return read_history_files(
        spark, _write_landing_files(spark, data_dir)
    ).records.selectExpr("ficheiro", *FEED_FIELDS)


def history_csv_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into an empty mart and return the status, reject count and loaded totals per file."""
    mart = ingest_history_files(
        create_mart(spark), _write_landing_files(spark, data_dir)
    )
    rejects = mart[QUARANTINE.name].filter("reason != 'missing_column'")
    file_totals = (
        union_all([mart[FACT.name], rejects])
        .groupBy(*exprs("source_file AS ficheiro"))
        .agg(
            *exprs(
                "count(reason) AS rejected",
                f"count({FACT.key}) AS facts",
                f"{amount_total('receitataxas')} AS receitataxas",
                f"{count_total('numcontentores')} AS numcontentores",
                f"{amount_total('teutotal')} AS teutotal",
                f"{count_total('numdias')} AS numdias",
            )
        )
    )
    ingestion_log = mart.read(FILE_INGESTION_LOG).selectExpr(
        "ficheiro", "status", "records"
    )
    return ingestion_log.join(file_totals, "ficheiro", "left").fillna(0)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir)[FEED.name]


def _read_validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.validate_feed(_read_feed(spark, data_dir))


def _get_new_members(
    spark: SparkSession,
    data_dir: str,
    dimension: Dimension,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    return (
        MartPreview(InputFolder(spark, data_dir), rules).feed_members(dimension).new()
    )


def _write_landing_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "history-files")
    land_history_files(InputFolder(spark, data_dir)[FEED_TEXT.name], landing_dir)
    return landing_dir
