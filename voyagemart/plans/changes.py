"""Read an incremental ERP extract and detect changes against the stored facts."""

from collections import ChainMap

from pyspark.sql import DataFrame

from voyagemart.operators.upsert import get_latest_per_key
from voyagemart.schema import FACT, FOREIGN_KEYS, MEASURES, Tables
from voyagemart.sources.inputs import (
    EXTRACT_ORDER_COLUMNS,
    INCREMENTAL_TABLES,
    SHIP_EXTRACTS,
    SHIPS,
)

_FACT_VALUES_SQL = ", ".join(
    f"CAST({name} AS {FACT.columns[name]}) AS {name}"
    for name in (*MEASURES, *FOREIGN_KEYS)
)


def read_incremental_extract(inputs: Tables) -> Tables:
    """Return the ERP tables with the incremental voyages, fees and containers, and the latest record for each ship."""
    latest_ships = SHIPS.conform(
        get_latest_per_key(
            inputs[SHIP_EXTRACTS.name], [SHIPS.key], EXTRACT_ORDER_COLUMNS
        )
    )
    unchanged_ships = inputs[SHIPS.name].join(latest_ships, SHIPS.key, "left_anti")
    overrides = {
        table.name: inputs[incremental.name]
        for table, incremental in INCREMENTAL_TABLES.items()
    }
    return ChainMap(
        {SHIPS.name: unchanged_ships.unionByName(latest_ships), **overrides}, inputs
    )


def detect_fact_changes(
    stored_facts: DataFrame, extracted_facts: DataFrame, voyages: DataFrame
) -> DataFrame:
    """Compare stored and extracted facts for each of the extract's ``voyages`` that has a fact on either side.

    ``action`` is 'inserted', 'updated', 'unchanged' or 'withdrawn'. Each row has the voyage's ``source_id``,
    ``previous_idviagens``, ``revenue_change`` and new measures and keys. If appends have created duplicate
    facts for a voyage, all but the first are withdrawn.
    """
    previous_facts = (
        stored_facts.filter("source = 'erp'")
        .join(voyages.selectExpr("idviagem AS source_id"), "source_id", "left_semi")
        .selectExpr(
            "source_id",
            f"row_number() OVER (PARTITION BY source_id ORDER BY {FACT.key}) > 1 AS surplus",
            f"{FACT.key} AS previous_idviagens",
            f"struct({_FACT_VALUES_SQL}) AS before",
        )
    )
    action_sql = """
        CASE WHEN after IS NULL THEN 'withdrawn'
             WHEN before IS NULL THEN 'inserted'
             WHEN before = after THEN 'unchanged'
             ELSE 'updated' END AS action"""
    revenue_change_sql = "CAST(coalesce(after.receitataxas, 0) - coalesce(before.receitataxas, 0) AS decimal(28,2))"
    return (
        previous_facts.join(
            extracted_facts.selectExpr(
                "source_id", f"struct({_FACT_VALUES_SQL}) AS extracted"
            ),
            "source_id",
            "full",
        )
        .selectExpr("*", "IF(surplus, NULL, extracted) AS after")
        .selectExpr(
            "source_id",
            action_sql,
            "previous_idviagens",
            f"{revenue_change_sql} AS revenue_change",
            "after.*",
        )
    )
