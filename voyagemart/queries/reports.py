"""Management report queries. These read ERP facts unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from voyagemart.jobs.dashboards import (
    RECONCILIATION,
    build_dataset_catalogue,
    refresh_dashboards,
)
from voyagemart.plans.preview import MartPreview
from voyagemart.queries.workspace import create_store, open_erp, create_full_mart
from voyagemart.reports import durations, estimates, fleet, revenue, storage
from voyagemart.runtime.scratch import materialize
from voyagemart.schema import ORIGIN
from voyagemart.sources.inputs import FEED, InputFolder


def revenue_by_origin_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee revenue in euros and voyage count per origin country."""
    return revenue.by_origin_country(open_erp(spark, data_dir))


def consolidated_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per origin country across all three sources, with a breakdown by source."""
    preview = MartPreview(InputFolder(spark, data_dir), keep=materialize)
    return revenue.aggregate_by_country_and_source(
        preview.facts(["receitataxas"], [ORIGIN]), preview.members(ORIGIN)
    )


def finance_by_voyage_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, revenue per voyage and share of total revenue for each voyage type."""
    return revenue.by_voyage_type(open_erp(spark, data_dir))


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per origin country with year-to-date totals and year-over-year growth."""
    return revenue.year_over_year(open_erp(spark, data_dir))


def top_ships_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ships by revenue for each company and year."""
    return revenue.top_ships_per_company(open_erp(spark, data_dir))


def ship_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ships by revenue, with running totals to measure revenue concentration."""
    return revenue.ship_concentration(open_erp(spark, data_dir))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize voyage durations by origin, by voyage type and by arrival month."""
    return durations.duration_summary(open_erp(spark, data_dir))


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voyages whose duration is negative or an outlier for their origin."""
    return durations.duration_outliers(open_erp(spark, data_dir))


def fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voyages, ships, days at sea, containers and weight by company, by ship and by skipper."""
    return fleet.activity(open_erp(spark, data_dir))


def ship_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's port calls with the number of days since its previous call."""
    return fleet.return_intervals(open_erp(spark, data_dir))


def voyages_at_sea_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of voyages, ships and containers in transit to the port."""
    return fleet.at_sea_daily(open_erp(spark, data_dir))


def skipper_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed voyages, to any destination, that overlap another by the same skipper."""
    return fleet.find_double_bookings(open_erp(spark, data_dir))


def legs_to_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum legs and minimum days from each harbour to the port over previously sailed routes."""
    return fleet.find_shortest_routes_to_port(open_erp(spark, data_dir))


def approx_distinct_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ship, skipper and container counts by year and origin country, with subtotals."""
    return estimates.estimate_fleet_distinct_counts(open_erp(spark, data_dir))


def approx_container_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate container weight quantiles per voyage type, for planning yard and crane loads."""
    return estimates.estimate_container_weight_quantiles(open_erp(spark, data_dir))


def approx_frequent_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent ship names in the history feed, with estimated row counts."""
    return estimates.estimate_frequent_ships(InputFolder(spark, data_dir)[FEED.name])


def storage_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and logical bytes per ERP mart table, now and projected for each of the next five years."""
    erp = open_erp(spark, data_dir)
    return storage.project_logical_size(erp.dimensions(), erp)


def physical_storage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate disk usage of the fully refreshed mart and its access paths over five years."""
    return storage.estimate_physical_size(create_full_mart(spark, data_dir))


def dashboard_datasets_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart, then the dashboard datasets, and list the datasets with their control totals."""
    return build_dataset_catalogue(
        refresh_dashboards(
            create_full_mart(spark, data_dir), create_store(spark, "dashboards")
        )
    )


def dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart and dashboards, and return the totals each dimension's reports include and exclude."""
    dashboards = refresh_dashboards(
        create_full_mart(spark, data_dir), create_store(spark, "dashboards")
    )
    return dashboards[RECONCILIATION].drop("mart_version")
