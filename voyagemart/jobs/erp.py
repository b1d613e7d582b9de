"""Load the operational (ERP) tables into the mart."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voyagemart.functions.sql import as_json, exprs, union_all
from voyagemart.jobs.dimensions import upsert_members
from voyagemart.jobs.load import FACT_CLUSTERING_KEYS, IntegrityError, Load, loading
from voyagemart.operators.integrity import build_limit_conditions
from voyagemart.operators.members import lookup_natural_key
from voyagemart.operators.ordering import with_row_number
from voyagemart.plans.changes import detect_fact_changes
from voyagemart.plans.erp import Erp
from voyagemart.plans.staging import (
    STAGED_DIMENSIONS,
    STAGED_FACT,
    map_staged_facts,
    map_staged_members,
    build_staging_tables,
)
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.concurrency import map_concurrently, run_concurrently
from voyagemart.runtime.scratch import Scratch
from voyagemart.schema import (
    DATE,
    DIMENSIONS,
    FACT,
    MEASURES,
    STORED_FACT,
    Dimension,
    Table,
    Tables,
)
from voyagemart.sources.inputs import VOYAGES
from voyagemart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

PROBLEMS = Table("erp_problems", {"idviagem": "bigint", "problem": "string"})
# Change log stored alongside the star schema: the actions each merge applied to the voyages in its extract.
CHANGES = Table(
    "erp_changes",
    {
        "source_id": "bigint",
        "action": "string",
        "previous_idviagens": "bigint",
        "revenue_change": "decimal(28,2)",
        "load_number": "int",
    },
)

_EXPECTED_NON_EMPTY_TABLES = (STAGED_DIMENSIONS[DATE].name, STAGED_FACT.name)
_VOYAGE_DETAIL_COLUMNS = (
    "idviagem",
    "datapartida",
    "datacompleta",
    "idbarco",
    "idempresabarco",
    "idcondutor",
    "idorigem",
)


def stage_erp(erp: Erp, staging: Scratch) -> dict[str, DataFrame]:
    """Write and return the seven staging tables, overwriting any that exist. Clean up with ``staging.drop()``."""
    staging_tables = build_staging_tables(erp)

    def stage_table(name: str) -> DataFrame:
        df = staging.keep(staging_tables[name], name)
        if name in _EXPECTED_NON_EMPTY_TABLES and df.isEmpty():
            log.warning("the staging table %s is empty", name)
        return df

    return dict(
        zip(
            staging_tables, map_concurrently(staging.spark, stage_table, staging_tables)
        )
    )


def select_valid_facts(staging_tables: Tables) -> DataFrame:
    """Return the staged facts that have both dates and all dimension members, mapped to the fact table's columns."""
    facts_df = map_staged_facts(staging_tables).filter("loadable")
    return facts_df.selectExpr(
        *MEASURES,
        *(f"{dimension.key} AS {dimension.foreign_key}" for dimension in DIMENSIONS),
        "'erp' AS source",
        "idviagem AS source_id",
        "string(NULL) AS source_file",
    )


def load_erp(
    load: Load,
    tables: Tables,
    rules: LoadRules = DEFAULT_RULES,
    reload: bool = True,
    stage: bool = True,
) -> None:
    """Stage the extract, upsert the six dimensions, load the fact table and validate its foreign keys.

    Completed voyages to the port with a missing date or member are quarantined. With ``reload=False``,
    facts are appended. With ``stage=False``, the extract is loaded directly into the mart, which avoids
    a copy when ``tables`` are files that do not change during the load.
    """
    load.load_facts(
        _stage_and_upsert_dimensions(load, tables, rules, stage),
        reload,
        in_source_order=False,
    )
    _validate_foreign_keys(load)
    load.reached("erp_facts")


def build_erp_mart(
    mart: TableStore,
    tables: Tables,
    rules: LoadRules = DEFAULT_RULES,
    stage: bool = True,
) -> Snapshot:
    """Rebuild the entire mart from ERP data only."""
    with loading(mart, "ERP build", empty=True) as load:
        load_erp(load, tables, rules, stage=stage)
    return mart.current()


def append_erp(
    mart: TableStore, tables: Tables, rules: LoadRules = DEFAULT_RULES
) -> Snapshot:
    """Upsert a new extract's members and append all its facts. Previously loaded voyages produce duplicate facts."""
    with loading(mart, "ERP append") as load:
        load_erp(load, tables, rules, reload=False)
    return mart.current()


def merge_erp(
    mart: TableStore, tables: Tables, rules: LoadRules = DEFAULT_RULES
) -> Snapshot:
    """Upsert a new extract's members, and insert, update or delete the facts for its voyages.

    Fact ids are preserved, and facts from other voyages and sources are unaffected. Changes are logged in ``CHANGES``
    and summarized by action in the load notes. Merging the same extract again leaves the facts unchanged.
    """
    with loading(mart, "ERP merge") as load:
        existing_df = load.draft[FACT.name]
        changes_df = load.staging.keep(
            detect_fact_changes(
                existing_df,
                _stage_and_upsert_dimensions(load, tables, rules),
                tables[VOYAGES.name],
            )
        )
        action_totals_df = changes_df.groupBy("action").agg(
            *exprs("count(*) AS facts", "sum(revenue_change) AS revenue_change")
        )
        unchanged_count = (
            existing_df.filter("source = 'erp'").count()
            - changes_df.filter("action != 'inserted'").count()
        )
        report = {
            action: {"facts": count, "revenue_change": change}
            for action, count, change in action_totals_df.collect()
        }
        load.draft.notes["changes"] = {
            "kept": {"facts": unchanged_count, "revenue_change": "0.00"},
            **report,
        }
        load.draft.append(CHANGES, load.stamped(changes_df))
        _apply_changes(
            load, changes_df, rewrite=bool(report.keys() & {"updated", "withdrawn"})
        )
        _validate_foreign_keys(load)
    log.info("merged into %s: %s", mart.root, load.draft.notes["changes"])
    return mart.current()


def find_constraint_violations(erp: Erp) -> DataFrame:
    """Return one row per candidate voyage and fact table constraint it would violate, named in ``problem``."""
    candidates_df = erp.checked_voyages().filter("completed AND to_port AND ship_found")
    exceeds_limit = build_limit_conditions(FACT)
    limit_violations = (
        f"array(IF({exceeds_limit['receitataxas']}, 'revenue_too_large', NULL),"
        f" IF({exceeds_limit['teutotal']}, 'weight_too_large', NULL))"
    )
    return (
        erp.measured(candidates_df, *FACT.amounts)
        .selectExpr("idviagem", f"explode(problems || {limit_violations}) AS problem")
        .filter("problem IS NOT NULL")
    )


@dataclass(frozen=True)
class StrictLoadResult:
    """Result of a strict load: whether it was ``published``, and the stored ``problems`` that blocked it, if any."""

    published: bool
    problems: DataFrame


def build_erp_mart_strictly(
    mart: TableStore, tables: Tables, rules: LoadRules = DEFAULT_RULES
) -> StrictLoadResult:
    """Build the mart only if no voyage violates a constraint. Violations are stored in ``<root>/gate``."""
    validation_store = TableStore(mart.spark, f"{mart.root}/gate")
    with loading(validation_store, "ERP constraint check") as load:
        load.draft.replace(PROBLEMS, find_constraint_violations(Erp(tables, rules)))
    violation_count = load.draft.stored(PROBLEMS).rows
    if violation_count:
        message = f"the strict ERP load failed: {violation_count} problems are listed in {validation_store.root}"
        log.error(message)
        mart.begin().record_failure(message)
    else:
        build_erp_mart(mart, tables, rules)
    return StrictLoadResult(
        not violation_count, validation_store.current().read(PROBLEMS)
    )


def _stage_and_upsert_dimensions(
    load: Load, tables: Tables, rules: LoadRules, stage: bool = True
) -> DataFrame:
    """Stage the extract, quarantine invalid voyages and upsert the members. Return the facts with the mart's keys."""
    erp = Erp(tables, rules, load.staging.keep)
    staging_tables = (
        stage_erp(erp, load.staging) if stage else build_staging_tables(erp)
    )
    dimensions_to_remap = [
        dim for dim in DIMENSIONS if dim.generated_key and load.draft.stored(dim).rows
    ]
    members = {
        dimension.name: map_staged_members(staging_tables, dimension)
        for dimension in DIMENSIONS
    }
    run_concurrently(
        load.spark,
        lambda: upsert_members(load, members),
        lambda: _quarantine_voyages(load, erp),
    )
    load.reached("erp_members")

    facts_df = select_valid_facts(staging_tables)
    for dimension in dimensions_to_remap:
        facts_df = _remap_surrogate_keys(
            facts_df, dimension, members[dimension.name], load.draft.read(dimension)
        )
    return facts_df


def _apply_changes(load: Load, changes_df: DataFrame, rewrite: bool) -> None:
    """Append the new facts or, if ``rewrite`` is set, rewrite the table to apply updates and deletes as well."""
    facts_df = changes_df.selectExpr(
        "*", "'erp' AS source", "string(NULL) AS source_file"
    )
    inserts_df = facts_df.filter("action = 'inserted'")
    if not rewrite:
        load.load_facts(inserts_df, in_source_order=False)
        return
    clustering_keys = exprs(*FACT_CLUSTERING_KEYS)
    last_id = load.draft.stored(FACT).last_id
    numbered_df = with_row_number(
        inserts_df,
        [*clustering_keys, "source_id"],
        FACT.key,
        last_id,
        load.staging.keep,
    )
    modified_df = facts_df.filter(
        "action IN ('updated', 'withdrawn')"
    ).withColumnRenamed("previous_idviagens", FACT.key)
    unchanged_df = load.draft[FACT.name].join(modified_df, FACT.key, "left_anti")
    merged_df = union_all(
        [
            unchanged_df,
            load.stamped(numbered_df),
            load.stamped(modified_df.filter("action = 'updated'")),
        ]
    )
    load.draft.replace(
        STORED_FACT,
        merged_df.repartitionByRange(*clustering_keys, FACT.key).sortWithinPartitions(
            *clustering_keys
        ),
    )


def _validate_foreign_keys(load: Load) -> None:
    orphan_counts = load.orphans(
        load.draft[FACT.name].filter(f"load_number = {load.draft.version}")
    )
    if any(orphan_counts.values()):
        raise IntegrityError(
            f"loaded facts have keys without a member: {orphan_counts}"
        )


def _quarantine_voyages(load: Load, erp: Erp) -> None:
    invalid_df = erp.port_voyages.filter("completed AND fate != 'loaded'")
    reason = "array_join(problems, ',')"
    record = as_json(_VOYAGE_DETAIL_COLUMNS)
    load.quarantine(
        invalid_df, "erp", source_id="idviagem", reason=reason, record=record
    )


def _remap_surrogate_keys(
    facts_df: DataFrame,
    dimension: Dimension,
    staged_df: DataFrame,
    target_df: DataFrame,
) -> DataFrame:
    """Replace the extract's surrogate keys with the mart's, matching members on their natural key."""
    join_key = dimension.foreign_key
    key_map_df = lookup_natural_key(
        staged_df.withColumnRenamed(dimension.key, join_key), target_df, dimension
    )
    return (
        facts_df.join(key_map_df.selectExpr(join_key, dimension.key), join_key)
        .drop(join_key)
        .withColumnRenamed(dimension.key, join_key)
    )
