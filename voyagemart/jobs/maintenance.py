"""Compaction of tables fragmented by repeated appends."""

import logging
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from voyagemart.functions.sql import as_json, exprs
from voyagemart.jobs.load import FACT_CLUSTERING_KEYS, IntegrityError, Load, loading
from voyagemart.runtime.concurrency import map_concurrently
from voyagemart.schema import DATE, FACT, SHIP, Table
from voyagemart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

MAX_FOLDERS = 32
_NESTED_TYPES = ("array", "map", "struct", "variant")


def compact_mart(mart: TableStore) -> Snapshot:
    """Compact each table into one folder of evenly sized files and commit all tables together.

    The fact table is globally sorted by date, then ship. Raises ``IntegrityError`` if a table's row count or checksum
    changes. The snapshot notes record each table's row and file counts before and after compaction.
    """
    with loading(mart, "compaction") as load:

        def compact_table(table: Table) -> dict[str, int]:
            original_df = load.draft.read(table)
            load.draft.replace(
                table, _arranged(table, original_df, DATE.foreign_key, SHIP.foreign_key)
            )
            compacted_df = load.draft.read(table)
            stats_before, stats_after = map_concurrently(
                load.spark, _compute_count_and_checksum, (original_df, compacted_df)
            )
            if stats_before != stats_after:
                raise IntegrityError(
                    f"compaction changed {table.name} from {stats_before} to {stats_after}"
                )
            file_counts = {
                "files_before": len(original_df.inputFiles()),
                "files_after": len(compacted_df.inputFiles()),
            }
            return {
                "rows_before": stats_before.rows,
                "rows_after": stats_after.rows,
                **file_counts,
            }

        tables = _list_stored_tables(load)
        reports = map_concurrently(load.spark, compact_table, tables)
        load.draft.notes["compacted"] = {
            table.name: report for table, report in zip(tables, reports)
        }
        log.info("compacted %s: %s", mart.root, load.draft.notes["compacted"])
    return mart.current()


def compact_recent_folders(load: Load, max_folders: int = MAX_FOLDERS) -> None:
    """Keep every table within ``max_folders`` by merging its most recent folders.

    Where possible, merging starts at a folder no larger than all newer folders combined. This limits write
    amplification: a row is rewritten about once each time its table doubles in size.
    """
    for table in _list_stored_tables(load):
        paths = load.draft.paths(table)
        if len(paths) > max_folders:
            sizes = [load.draft.store.files.size(path) for path in paths]
            candidate_indices = (
                i
                for i, cumulative_size in enumerate(accumulate(sizes))
                if sizes[i] <= sum(sizes) - cumulative_size
            )
            merge_start = min(next(candidate_indices, max_folders), max_folders - 1)
            recent_df = load.spark.read.schema(table.ddl).parquet(*paths[merge_start:])
            load.draft.rewrite_after(
                table, merge_start, _arranged(table, recent_df, *FACT_CLUSTERING_KEYS)
            )


def _list_stored_tables(load: Load) -> list[Table]:
    """Return every table in the manifest, extended with all of its stored columns."""
    declared = load.draft.store.declared
    stored = load.draft.manifest.tables
    return [
        declared.get(name, Table(name, {})).extended(**stored[name].columns)
        for name in stored
    ]


def _arranged(table: Table, rows: DataFrame, *fact_sort_keys: str) -> DataFrame:
    if table.name != FACT.name:
        return rows.hint("rebalance")
    sort_columns = exprs(*fact_sort_keys, FACT.key)
    return rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def _compute_count_and_checksum(rows: DataFrame) -> Row:
    """Return the row count (``rows``) and an order-independent ``checksum`` of the rows."""
    # xxhash64 skips nulls, so hash a null indicator with each scalar column and serialize nested columns as JSON.
    hash_inputs = (
        (
            as_json([name])
            if dtype.startswith(_NESTED_TYPES)
            else f"{name} IS NULL, {name}"
        )
        for name, dtype in rows.dtypes
    )
    # Sum the signed 32-bit halves separately to avoid 64-bit overflow; summing full hashes would need slow, wide decimals.
    checksum_expr = "array(sum(shiftright(digest, 32)), sum(shiftright(shiftleft(digest, 32), 32))) AS checksum"
    return (
        rows.selectExpr(f"xxhash64({', '.join(hash_inputs)}) AS digest")
        .selectExpr("count(*) AS rows", checksum_expr)
        .first()
    )
