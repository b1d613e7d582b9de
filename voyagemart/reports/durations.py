"""Voyage duration reports. Exact quantiles are computed from duration histograms to avoid sorting the facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voyagemart.functions.amounts import count_total, safe_divide
from voyagemart.functions.sql import literal, stack
from voyagemart.operators.quantiles import build_histogram, compute_percentiles
from voyagemart.plans.star import Star
from voyagemart.runtime.scratch import materialize

# Breakdown name -> (required column, SQL expression for the member as a string).
BREAKDOWNS = {
    "origin": ("idorigem", "string(idorigem)"),
    "type": ("descricaotipoviagem", "descricaotipoviagem"),
    "month": (
        "datacompleta",
        "lpad(year(datacompleta), 4, '0') || '-' || lpad(month(datacompleta), 2, '0')",
    ),
}


def duration_summary(star: Star, by: Sequence[str] = tuple(BREAKDOWNS)) -> DataFrame:
    """Compute duration statistics per member of each breakdown in a single pass over the facts."""
    columns, member_exprs = zip(*(BREAKDOWNS[name] for name in by))
    group_keys = ["breakdown", "member"]
    facts = star.facts(*columns, "numdias").selectExpr(
        stack(group_keys, zip(map(literal, by), member_exprs)), "numdias"
    )
    return compute_percentiles(
        build_histogram(facts, group_keys, "numdias"),
        group_keys,
        "numdias",
        {"median_days": 50, "p90_days": 90},
        "sum(frequency) AS voyages",
        f"{count_total('numdias * frequency')} AS total_days",
        "min(numdias) AS min_days",
        "max(numdias) AS max_days",
        f"{safe_divide('sum(numdias * frequency)', 'sum(frequency) FILTER (WHERE numdias IS NOT NULL)')} AS mean_days",
    )


def duration_outliers(star: Star, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return voyages whose duration is 'negative', or a 'short' or 'long' outlier for their origin.

    Outliers are more than ``iqr_multiplier`` interquartile ranges below the origin's Q1 or above its Q3.
    """
    facts = materialize(star.facts("idviagem", "idorigem", "numdias"))
    histogram = build_histogram(facts, ["idorigem"], "numdias")
    quartiles = materialize(
        compute_percentiles(
            histogram, ["idorigem"], "numdias", {"q1_days": 25, "q3_days": 75}
        )
    )
    margin = f"{iqr_multiplier} * (q3_days - q1_days)"
    reason = f"""
        CASE WHEN numdias < 0 THEN 'negative'
             WHEN numdias < q1_days - {margin} THEN 'short'
             WHEN numdias > q3_days + {margin} THEN 'long' END"""
    return (
        facts.join(quartiles, "idorigem")
        .selectExpr(
            "idviagem",
            "idorigem",
            "numdias",
            "q1_days",
            "q3_days",
            f"{reason} AS reason",
        )
        .filter("reason IS NOT NULL")
    )
