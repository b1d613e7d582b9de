"""Queries for the full refresh, its final supplement loads, and mart maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagemart.functions.amounts import amount_total
from voyagemart.functions.sql import exprs, literal, union_all
from voyagemart.jobs.load import LoadFailed, loading
from voyagemart.jobs.maintenance import compact_mart
from voyagemart.jobs.refresh import MissingInputs, refresh_mart
from voyagemart.jobs.supplement import (
    FACT_REJECTS,
    MEMBER_REJECTS,
    load_supplement_members,
)
from voyagemart.operators.integrity import with_orphan_count
from voyagemart.operators.ordering import with_row_number
from voyagemart.operators.profile import key_profile
from voyagemart.plans.preview import MartPreview
from voyagemart.plans.supplement import with_member_id
from voyagemart.queries.erp import FACT_COLUMNS
from voyagemart.queries.workspace import (
    create_erp_mart,
    create_mart_with_dimensions,
    create_mart,
    create_full_mart,
)
from voyagemart.reports import reconciliation
from voyagemart.rules import LEGACY_RULES
from voyagemart.runtime.concurrency import map_concurrently
from voyagemart.runtime.scratch import new_scratch_path
from voyagemart.schema import (
    DIMENSIONS,
    FACT,
    MEASURES,
    QUARANTINE,
    STAR_TABLES,
    STORED_FACT,
    VOYAGE_TYPE,
    Table,
)
from voyagemart.sources.inputs import (
    FEES,
    MEMBER_STATEMENTS,
    SUPPLEMENT_TABLES,
    InputFolder,
)

_NUM_APPENDS = 8
_LABEL_COLUMNS = (
    "datacompleta",
    "nomeporto",
    "nomebarco",
    "nomecondutor",
    "nomeempresabarco",
)


class StopRequested(Exception):
    """Raised to interrupt a refresh deliberately."""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from all three sources and return every published fact with its source lineage."""
    facts = create_full_mart(spark, data_dir)[FACT.name]
    return facts.selectExpr(
        "source", "source_id", FACT.key, *FACT_COLUMNS, VOYAGE_TYPE.foreign_key
    )


def full_refresh_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart under the legacy rules to reproduce figures published with them."""
    return create_full_mart(spark, data_dir, LEGACY_RULES)[FACT.name].selectExpr(
        "source", "source_id", *MEASURES
    )


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a refresh between the history member and fact loads, then resume it.

    Returns a key profile of each published table at three stages: 'before', 'stopped' and 'restarted'.
    """

    def stop_before_history_facts(step: str) -> None:
        if step == "history_members":
            raise StopRequested("stopped for the recovery drill")

    inputs = InputFolder(spark, data_dir)
    mart = create_erp_mart(spark, data_dir)
    snapshots = {"before": mart.current()}
    try:
        refresh_mart(mart, inputs, on_step=stop_before_history_facts)
    except LoadFailed as exc:
        if not isinstance(exc.__cause__, StopRequested):
            raise
        snapshots["stopped"] = mart.current()
        snapshots["restarted"] = refresh_mart(mart, inputs, resume=exc.run_id)
    return union_all(
        key_profile(snapshot, STAR_TABLES).selectExpr(
            f"{literal(stage)} AS moment", "*"
        )
        for stage, snapshot in snapshots.items()
    )


def refresh_missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate missing inputs: refresh one mart with all inputs, without fees, and without the supplement.

    Returns each run's status and missing inputs, with statistics for the published tables after that run.
    """
    mart = create_mart(spark)

    def run_refresh(run_number: int, *omitted: Table) -> DataFrame:
        inputs = InputFolder(
            spark,
            data_dir,
            {table.name: new_scratch_path(spark, table.name) for table in omitted},
        )
        try:
            status, missing = (
                "published",
                refresh_mart(mart, inputs, supplement_optional=True).notes[
                    "missing_inputs"
                ],
            )
        except LoadFailed as exc:
            if not isinstance(exc.__cause__, MissingInputs):
                raise
            status, missing = "failed", exc.__cause__.names
        snapshot = mart.current()
        return union_all(
            snapshot.read(table).selectExpr(
                f"{run_number} AS run_number",
                f"{literal(table.name)} AS table_name",
                f"{literal(status)} AS status",
                f"string({literal(','.join(missing) or None)}) AS missing_inputs",
                "count(*) AS row_count",
                f"max({table.key}) AS max_key",
                f"{amount_total('receitataxas') if table is FACT else 'NULL'} AS revenue",
            )
            for table in STAR_TABLES
        )

    return union_all(
        [run_refresh(1), run_refresh(2, FEES), run_refresh(3, *SUPPLEMENT_TABLES)]
    )


def mart_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full mart in multiple appends, compact it, and return each fact with its labels and file position."""
    full_mart = create_full_mart(spark, data_dir)
    mart = create_mart_with_dimensions(spark, full_mart)
    with loading(mart, "piecemeal fact load") as load:
        batches = [
            full_mart[FACT.name].filter(f"{FACT.key} % {_NUM_APPENDS} = {i}")
            for i in range(_NUM_APPENDS)
        ]
        map_concurrently(
            spark, lambda batch: load.draft.append(STORED_FACT, batch), batches
        )

    compacted = compact_mart(mart)
    facts = compacted[FACT.name].selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index + 1 AS file_row"
    )
    files = with_row_number(
        facts.select("file").distinct(), exprs("length(file)", "file"), "file_number"
    )
    # Each join may shuffle the facts, so drop the long file name first and join the largest dimensions last.
    facts = facts.join(F.broadcast(files), "file").drop("file")
    for dimension, label in sorted(
        zip(DIMENSIONS, _LABEL_COLUMNS), key=lambda pair: compacted.stored(pair[0]).rows
    ):
        members = compacted[dimension.name].selectExpr(
            f"{dimension.key} AS {dimension.foreign_key}", label
        )
        facts = facts.join(members, dimension.foreign_key, "left")
    return facts.selectExpr(
        "source",
        "source_id",
        *FACT.columns,
        *_LABEL_COLUMNS,
        "int(file_number) AS file_number",
        "file_row",
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart and count quarantined rows by source and reason."""
    return reconciliation.summarize_quarantine(create_full_mart(spark, data_dir))


def supplement_members_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the member statements to the ERP and history dimensions and return each statement's outcome."""
    inputs = InputFolder(spark, data_dir)
    statements = inputs[MEMBER_STATEMENTS.name]
    mart = create_mart_with_dimensions(
        spark, MartPreview(inputs, with_supplement=False).dimensions()
    )
    with loading(mart, "supplement member load") as load:
        load_supplement_members(load, statements)
    rejects = mart.current()[QUARANTINE.name].filter(
        f"source = {literal(MEMBER_REJECTS)}"
    )
    return (
        with_member_id(statements)
        .join(
            rejects.selectExpr("source_id AS instrucao", "reason"), "instrucao", "left"
        )
        .selectExpr(
            "instrucao", "tabela", "member_id", "coalesce(reason, 'loaded') AS outcome"
        )
    )


def supplement_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fact statements as the last refresh step and return each one's outcome, id and orphan key count."""
    mart = create_full_mart(spark, data_dir)
    loaded = with_orphan_count(
        mart[FACT.name].filter("source = 'supplement'"), mart, DIMENSIONS
    )
    rejects = mart[QUARANTINE.name].filter(f"source = {literal(FACT_REJECTS)}")
    return union_all(
        [
            loaded.selectExpr(
                "source_id AS instrucao", "'loaded' AS outcome", FACT.key, "orphan_keys"
            ),
            rejects.selectExpr("source_id AS instrucao", "reason AS outcome"),
        ]
    )
