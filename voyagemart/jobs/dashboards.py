"""Materialized datasets for the management dashboards."""

import logging

from pyspark.sql import DataFrame

from voyagemart.functions.sql import literal, union_all
from voyagemart.jobs.load import loading
from voyagemart.operators.integrity import with_missing_members
from voyagemart.plans import cube
from voyagemart.plans.star import FlatStar, MartStar, Star
from voyagemart.reports import durations, fleet, revenue
from voyagemart.runtime.concurrency import map_concurrently, run_concurrently
from voyagemart.schema import DIMENSIONS, FACT, MEASURES, Table
from voyagemart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

DATASETS = {
    "headline_totals": cube.browse,
    "revenue_by_origin_country": revenue.by_origin_country,
    "revenue_year_over_year": revenue.year_over_year,
    "finance_by_voyage_type": revenue.by_voyage_type,
    "top_ships_per_company": revenue.top_ships_per_company,
    "trip_duration": durations.duration_summary,
    "fleet_activity": fleet.activity,
}
EXCLUDED_FACTS = "left_out_facts"
RECONCILIATION = "reconciliation"

_ATTRIBUTES = ("datacompleta", "ano", "mes", "pais", "nomebarco", "descricaotipoviagem")


def refresh_dashboards(mart: Snapshot, dashboard_store: TableStore) -> Snapshot:
    """Rebuild all datasets from one mart snapshot and publish them atomically.

    Like the cube, the datasets include only facts that match all six dimensions, so all their totals are consistent.
    The other facts are written to ``EXCLUDED_FACTS``, and ``RECONCILIATION`` reconciles both sets with the full mart.
    This is a no-op if the datasets were already built from this version or a later one.
    """
    if not dashboard_store.current().has_batch(mart.store.root, mart.version):
        with loading(dashboard_store, "dashboard refresh", empty=True) as load:

            def write_table(name: str, df: DataFrame) -> None:
                df = df.selectExpr("*", f"{mart.version} AS mart_version")
                load.draft.replace(Table.like(name, df), df)

            def write_datasets() -> None:
                keys = (dimension.key for dimension in DIMENSIONS)
                star = FlatStar(
                    load.staging.keep(
                        MartStar(mart).facts(*keys, *_ATTRIBUTES, *MEASURES)
                    )
                )
                map_concurrently(
                    load.spark,
                    lambda name: write_table(name, DATASETS[name](star)),
                    DATASETS,
                )

            def reconcile_excluded_facts() -> None:
                validated_df = with_missing_members(mart[FACT.name], mart, DIMENSIONS)
                write_table(
                    EXCLUDED_FACTS, validated_df.filter("size(missing_members) > 0")
                )
                write_table(
                    RECONCILIATION,
                    cube.reconcile_totals(mart[FACT.name], load.draft[EXCLUDED_FACTS]),
                )
                load.draft.notes["left_out"] = report_excluded_facts(
                    FlatStar(load.draft[EXCLUDED_FACTS])
                )

            run_concurrently(load.spark, write_datasets, reconcile_excluded_facts)
            load.draft.mark_batch(mart.store.root, mart.version)
    return dashboard_store.current()


def report_excluded_facts(facts: Star) -> dict[str, object]:
    """Return the six measures for facts excluded due to a missing member, logging a warning if there are any."""
    totals = cube.browse(facts).first()
    if totals.fact_rows:
        log.warning(
            "%d facts with %s euros lack a member and are left out",
            totals.fact_rows,
            totals.receitataxas,
        )
    return totals.asDict()


def build_dataset_catalogue(dashboards: Snapshot) -> DataFrame:
    """Return each stored dataset's row count, source mart version and, where available, control totals.

    Facts that appear under several breakdowns or scopes are counted once, so a report's totals plus those of the
    excluded facts equal the reconciliation totals.
    """

    def summarize_dataset(name: str, df: DataFrame) -> DataFrame:
        df = df.selectExpr("*", "1 AS voyages") if name == EXCLUDED_FACTS else df
        df = df.withColumnsRenamed(
            {"receitataxas": "revenue", cube.FACT_ROWS: "voyages"}
        )
        breakdown_count = (
            "greatest(count(DISTINCT breakdown), 1)"
            if "breakdown" in df.columns
            else "1"
        )
        scope_filter = "FILTER (WHERE scope = 'all')" if name == RECONCILIATION else ""
        total_exprs = {
            "voyages": f"sum(voyages) {scope_filter} div {breakdown_count}",
            "revenue": f"CAST(sum(revenue) {scope_filter} AS decimal(28,2))",
        }
        return df.selectExpr(
            f"{literal(name)} AS dataset",
            "max(mart_version) AS mart_version",
            "count(*) AS row_count",
            *(
                f"{expr} AS {column}"
                for column, expr in total_exprs.items()
                if column in df.columns
            ),
        )

    return union_all(summarize_dataset(name, df) for name, df in dashboards.items())
