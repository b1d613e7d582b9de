"""Ship and skipper utilization reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voyagemart.functions.amounts import amount_total, count_total
from voyagemart.functions.dates import duration_days
from voyagemart.functions.sql import exprs, literal, stack
from voyagemart.operators.intervals import (
    aggregate_active_intervals_by_day,
    count_overlaps,
)
from voyagemart.operators.joins import null_safe_join
from voyagemart.operators.ordering import with_group_row_number
from voyagemart.operators.paths import compute_shortest_paths
from voyagemart.plans.erp import Erp
from voyagemart.plans.star import Star

BREAKDOWNS = {"company": "idempresabarco", "ship": "idbarco", "skipper": "idcondutor"}

_DATE_COLUMNS = ("datapartida", "datacompleta")


def activity(star: Star, by: Sequence[str] = tuple(BREAKDOWNS)) -> DataFrame:
    """Aggregate voyages, distinct ships, days at sea, containers and weight per member of each breakdown."""
    breakdowns = [(literal(name), BREAKDOWNS[name]) for name in by]
    return (
        star.facts(*BREAKDOWNS.values(), "numdias", "numcontentores", "teutotal")
        .selectExpr("*", stack(["breakdown", "member_id"], breakdowns))
        .groupBy("breakdown", "member_id")
        .agg(
            *exprs(
                "count(*) AS voyages",
                "count(DISTINCT idbarco) AS ships",
                f"{count_total('numdias')} AS days_at_sea",
                f"{count_total('numcontentores')} AS containers",
                f"{amount_total('teutotal')} AS weight",
            )
        )
    )


def return_intervals(star: Star) -> DataFrame:
    """Return each port call with its per-ship ``visit`` number and the days since the ship's previous arrival."""
    port_calls_df = star.facts("idviagem", "idbarco", *_DATE_COLUMNS)
    order_columns = ["datacompleta", "idviagem"]
    return with_group_row_number(
        port_calls_df, "idbarco", order_columns, "visit", previous=order_columns
    ).selectExpr(
        "idviagem",
        "idbarco",
        "datacompleta AS datachegada",
        "visit",
        "previous_idviagem",
        f"{duration_days('datacompleta', 'previous_datacompleta')} AS days_since_previous",
        f"{duration_days('datapartida', 'previous_datacompleta')} AS turnaround_days",
    )


def at_sea_daily(star: Star) -> DataFrame:
    """Return daily counts of arrivals and of the voyages, distinct ships and containers en route to the port.

    A voyage is at sea from departure to arrival, inclusive. It is never at sea if its arrival precedes its departure.
    """
    daily_df = aggregate_active_intervals_by_day(
        star.facts("idbarco", *_DATE_COLUMNS, "numcontentores"),
        *_DATE_COLUMNS,
        "idbarco",
        "numcontentores",
    )
    return daily_df.toDF("sea_day", "voyages", "ships", "containers", "arrivals")


def find_double_bookings(erp: Erp) -> DataFrame:
    """Find completed voyages, to any destination, that overlap another voyage with the same skipper.

    ``overlapping`` counts the other voyages, and ``other_ship`` counts those on a different ship.
    """
    voyages_df = erp.voyages.filter(
        "completed AND idcondutor IS NOT NULL AND datapartida < datacompleta"
    )
    voyages_df = voyages_df.selectExpr(
        "idviagem", "idcondutor", "idbarco", *_DATE_COLUMNS
    )
    skipper_overlaps_df = count_overlaps(
        voyages_df, ["idcondutor"], *_DATE_COLUMNS, "overlapping"
    )
    same_ship_overlaps_df = count_overlaps(
        voyages_df, ["idcondutor", "idbarco"], *_DATE_COLUMNS, "same_ship"
    )
    overlapping_df = null_safe_join(
        voyages_df, skipper_overlaps_df, ["idcondutor", *_DATE_COLUMNS], "inner"
    )
    return null_safe_join(
        overlapping_df, same_ship_overlaps_df, ["idcondutor", "idbarco", *_DATE_COLUMNS]
    ).selectExpr(
        "idviagem",
        "idcondutor",
        "overlapping",
        "overlapping - coalesce(same_ship, 0) AS other_ship",
    )


def find_shortest_routes_to_port(erp: Erp) -> DataFrame:
    """Compute the minimum legs and minimum days from each harbour to the port over previously sailed routes.

    A route's edge weight is the duration of its fastest completed voyage. Both values are null if no path exists.
    """
    harbours_df = erp.harbours.selectExpr("idorigem AS node")
    routes_df = (
        erp.voyages.filter("completed AND numdias >= 0")
        .groupBy(*exprs("idorigem AS source", "destination AS target"))
        .agg(*exprs("min(numdias) AS length"))
        .join(harbours_df.toDF("source"), "source")
        .join(harbours_df.toDF("target"), "target")
    )
    distances_df = compute_shortest_paths(erp.port.toDF("node"), routes_df)
    return harbours_df.join(distances_df, "node", "left").toDF(
        "idlocalizacao", "legs", "fewest_days"
    )
