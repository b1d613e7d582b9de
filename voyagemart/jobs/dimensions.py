"""Upsert the dimension tables (SCD Type 1). Members are updated or inserted, never deleted."""

from dataclasses import replace

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs, create_labels_df, literal, union_all
from voyagemart.jobs.load import Load, loading
from voyagemart.operators.upsert import (
    get_latest_per_key,
    upsert_by_id,
    upsert_by_natural_key,
)
from voyagemart.plans.erp import to_ship_members
from voyagemart.runtime.concurrency import map_concurrently
from voyagemart.schema import DIMENSIONS, SHIP, Dimension, Table, Tables
from voyagemart.sources.inputs import EXTRACT_ORDER_COLUMNS
from voyagemart.sources.store import Snapshot, TableStore


def with_audit_columns(dimension: Dimension) -> Table:
    """Extend a dimension's schema with columns that record each member's outcome in the last upsert."""
    return dimension.extended(action="string", changed="boolean")


def upsert_members(load: Load, sources: Tables) -> None:
    """Upsert each source into the dimension of the same name. Ids must be unique within a source.

    Dimensions whose surrogate keys are regenerated per extract match on their natural key instead. Extra target
    columns, such as a ship's latest source extract, are preserved unless the source also provides them.
    """

    def upsert_dimension(dimension: Dimension) -> None:
        source_df, metadata = sources[dimension.name], load.draft.stored(dimension)
        if not metadata.rows:
            merged_df = source_df.selectExpr(
                *dimension.columns, "'inserted' AS action", "false AS changed"
            )
        elif dimension.generated_key:
            target_df = load.draft.read(dimension)
            merged_df = upsert_by_natural_key(
                target_df, source_df, dimension, metadata.last_id, load.staging.keep
            )
        else:
            extra_columns = {
                name: dtype
                for name, dtype in metadata.columns.items()
                if name not in with_audit_columns(dimension).columns
            }
            missing_columns = [
                name for name in extra_columns if name not in source_df.columns
            ]
            dimension = replace(
                dimension.extended(**extra_columns),
                insert_only=(*dimension.insert_only, *missing_columns),
            )
            source_df = source_df.selectExpr(
                "*",
                *(
                    f"CAST(NULL AS {extra_columns[name]}) AS {name}"
                    for name in missing_columns
                ),
            )
            merged_df = upsert_by_id(load.draft.read(dimension), source_df, dimension)
        load.draft.replace(with_audit_columns(dimension), merged_df)

    map_concurrently(
        load.spark,
        upsert_dimension,
        [dimension for dimension in DIMENSIONS if dimension.name in sources],
    )


def upsert_dimensions(mart: TableStore, sources: Tables) -> Snapshot:
    """Upsert each source into the dimension of the same name and publish the results atomically."""
    with loading(mart, "dimension upsert") as load:
        upsert_members(load, sources)
    return mart.current()


def get_latest_ships(extracts_df: DataFrame) -> DataFrame:
    """Return the latest extract record for each ship, regardless of ingestion order."""
    return get_latest_per_key(
        to_ship_members(extracts_df, *EXTRACT_ORDER_COLUMNS),
        [SHIP.key],
        EXTRACT_ORDER_COLUMNS,
    )


def build_upsert_report(mart: Snapshot) -> DataFrame:
    """Return the row counts for each dimension's last upsert: before, matched, changed, inserted and after."""
    members_df = union_all(
        mart.read(with_audit_columns(dimension)).selectExpr(
            f"{literal(dimension.name)} AS dimension", "action", "changed"
        )
        for dimension in DIMENSIONS
    )
    dimension_names_df = create_labels_df(
        mart.spark, ["dimension"], [[dimension.name] for dimension in DIMENSIONS]
    )
    return (
        union_all([members_df, dimension_names_df])
        .groupBy("dimension")
        .agg(
            *exprs(
                "count_if(action != 'inserted') AS rows_before",
                "count_if(action = 'updated') AS matched",
                "count_if(changed) AS changed",
                "count_if(action = 'inserted') AS inserted",
                "count(action) AS rows_after",
            )
        )
    )
