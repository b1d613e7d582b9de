"""Reconciliation reports between the sources and the mart."""

from pyspark.sql import DataFrame, GroupedData

from voyagemart.functions.amounts import amount_total, usd_to_eur, widen_decimal
from voyagemart.functions.sql import exprs, create_labels_df, literal, stack, union_all
from voyagemart.plans import history
from voyagemart.plans.erp import Erp
from voyagemart.plans.measures import with_measures
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.schema import DATE, FACT, QUARANTINE, STAR_TABLES, Tables
from voyagemart.sources.inputs import CONTAINERS, FEES

_EXCLUSION_REASONS = (
    "not_completed",
    "other_destination",
    "unknown_ship",
    "quarantined",
)


def build_load_audit(erp: Erp) -> DataFrame:
    """Count rows per mart table and excluded voyages per reason. ``warning`` flags an empty date or fact table."""
    counted_expr = "true AS counted"
    voyages_df = erp.checked_voyages().selectExpr(
        f"IF(fate = 'loaded', '{FACT.name}', fate) AS item", counted_expr
    )
    dimension_dfs = [
        df.selectExpr(f"{literal(name)} AS item", counted_expr)
        for name, df in erp.dimensions().items()
    ]
    label_rows = [
        [item] for item in (*(table.name for table in STAR_TABLES), *_EXCLUSION_REASONS)
    ]
    warning_expr = (
        f"item IN ('{DATE.name}', '{FACT.name}') AND count(counted) = 0 AS warning"
    )
    return (
        union_all(
            [
                voyages_df,
                *dimension_dfs,
                create_labels_df(voyages_df.sparkSession, ["item"], label_rows),
            ]
        )
        .groupBy("item")
        .agg(*exprs("count(counted) AS row_count", warning_expr))
    )


def summarize_quarantine(mart: Tables) -> DataFrame:
    """Count quarantined rows per source and reason, with their minimum and maximum source ids.

    A voyage with multiple reasons is counted once under each.
    """
    return (
        mart[QUARANTINE.name]
        .selectExpr("source", "explode(split(reason, ',')) AS reason", "source_id")
        .groupBy("source", "reason")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "min(source_id) AS first_id",
                "max(source_id) AS last_id",
            )
        )
    )


def reconcile_fees(erp: Erp) -> DataFrame:
    """Aggregate fee row counts and USD amounts by load outcome (``fate``), with EUR revenue for loaded voyages."""
    revenue_expr = amount_total(usd_to_eur("fee_usd", erp.rules.eur_per_usd))
    agg_exprs = exprs(
        "count(*) AS fee_rows", f"sum({widen_decimal('valor')}) AS fee_usd"
    )
    voyage_totals_df = (
        erp.tables[FEES.name]
        .groupBy(*exprs("viagem_idviagem AS idviagem"))
        .agg(*agg_exprs)
    )
    return _group_by_load_outcome(erp, voyage_totals_df).agg(
        *exprs(
            "sum(fee_rows) AS fee_rows",
            f"{amount_total('fee_usd')} AS fee_usd",
            f"IF(fate = 'loaded', {revenue_expr}, NULL) AS revenue_eur",
        )
    )


def reconcile_containers(erp: Erp) -> DataFrame:
    """Aggregate container row counts and weight by load outcome (``fate``), including duplicate booking metrics.

    A container booked twice on a voyage counts once, but both weights are summed. ``repeated_weight``
    is its total weight minus its heaviest row, and ``conflicts`` counts containers whose weights differ.
    """
    bookings_df = (
        erp.tables[CONTAINERS.name]
        .selectExpr(
            "viagem_idviagem AS idviagem",
            "idcontentor",
            f"{widen_decimal('pesocontentor')} AS weight",
        )
        .groupBy("idviagem", "idcontentor")
        .agg(
            *exprs(
                "count(*) AS copies",
                "sum(weight) AS total",
                "min(weight) AS lightest",
                "max(weight) AS heaviest",
            )
        )
    )
    count_exprs = {
        "container_rows": "sum(copies)",
        "containers": "count(*)",
        "conflicts": "count_if(lightest < heaviest)",
    }
    weight_exprs = {"weight": "sum(total)", "repeated_weight": "sum(total - heaviest)"}
    voyage_totals_df = bookings_df.groupBy("idviagem").agg(
        *exprs(
            *(
                f"{agg_expr} AS {name}"
                for name, agg_expr in (count_exprs | weight_exprs).items()
            )
        )
    )
    return _group_by_load_outcome(erp, voyage_totals_df).agg(
        *exprs(
            *(f"sum({name}) AS {name}" for name in count_exprs),
            *(f"{amount_total(name)} AS {name}" for name in weight_exprs),
        )
    )


def compute_fanout_overstatement(erp: Erp) -> DataFrame:
    """Compare revenue and weight with their legacy values per company and year, counting ``affected`` voyages."""
    amount_columns = {
        "revenue": "receitataxas",
        "legacy_revenue": "legacy_revenue",
        "weight": "teutotal",
        "legacy_weight": "legacy_weight",
    }
    return (
        with_measures(
            erp.facts("idviagem", "idempresabarco", "ano"), erp.tables, erp.rules
        )
        .groupBy("idempresabarco", "ano")
        .agg(
            *exprs(
                "count(*) AS voyages",
                "count_if(legacy_revenue != receitataxas OR legacy_weight != teutotal) AS affected",
                *(
                    f"{amount_total(column)} AS {name}"
                    for name, column in amount_columns.items()
                ),
            )
        )
    )


def count_feed_fallbacks(
    feed_df: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Count facts per history file and measure field where an empty or malformed value defaulted to 0."""
    count_exprs, unpivot_rows = [], []
    for field, parser in history.MEASURE_PARSERS.items():
        raw_column = f"raw_{field}"
        count_exprs.append(
            f"count_if(coalesce({raw_column}, '') = '') AS empty_{field}"
        )
        count_exprs.append(
            f"count_if({raw_column} != '' AND {parser(raw_column)} IS NULL) AS malformed_{field}"
        )
        unpivot_rows.append(
            (literal(field), "facts", f"empty_{field}", f"malformed_{field}")
        )
    return (
        history.validate_feed(feed_df, rules)
        .filter(history.IS_LOADED)
        .groupBy("ficheiro")
        .agg(*exprs("count(*) AS facts", *count_exprs))
        .selectExpr(
            "ficheiro",
            stack(["field", "facts", "empty_values", "malformed_values"], unpivot_rows),
        )
    )


def _group_by_load_outcome(erp: Erp, voyage_totals_df: DataFrame) -> GroupedData:
    """Group per-voyage totals, keyed by ``idviagem``, by each voyage's load outcome."""
    outcome_expr = """
        CASE WHEN fate IS NULL THEN 'no_voyage'
             WHEN fate IN ('unknown_ship', 'quarantined') THEN 'not_loadable'
             ELSE fate END"""
    joined_df = voyage_totals_df.join(
        erp.checked_voyages().selectExpr("idviagem", "fate"), "idviagem", "left"
    )
    return joined_df.selectExpr(
        f"{outcome_expr} AS fate", *voyage_totals_df.columns
    ).groupBy("fate")
