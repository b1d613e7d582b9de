"""Per-voyage measures from the ERP's fee and container rows.

Each child table is pre-aggregated to one row per voyage before the join. This avoids fan-out between
fees and containers, and keeps the rows of a skewed voyage key from all landing in a single task.
"""

from pyspark.sql import DataFrame

from voyagemart.functions.amounts import from_cents, to_cents, usd_to_eur
from voyagemart.functions.sql import exprs
from voyagemart.operators.distinct import count_distinct_ids
from voyagemart.rules import LoadRules
from voyagemart.schema import Tables
from voyagemart.sources.inputs import CONTAINERS, FEES


def with_fees(voyages: DataFrame, fees: DataFrame, rules: LoadRules) -> DataFrame:
    """Add the fee count (``fee_rows``) and the fee total in USD (``fee_usd``) and EUR (``receitataxas``)."""
    agg_exprs = exprs("count(*) AS fee_rows", f"sum({to_cents('valor')}) AS cents")
    totals = fees.groupBy(*exprs("viagem_idviagem AS idviagem")).agg(*agg_exprs)
    return voyages.join(totals, "idviagem", "left").selectExpr(
        "* EXCEPT (fee_rows, cents)",
        "coalesce(fee_rows, 0) AS fee_rows",
        f"coalesce({from_cents('cents')}, 0) AS fee_usd",
        f"CAST({usd_to_eur(from_cents('cents'), rules.eur_per_usd)} AS decimal(18,2)) AS receitataxas",
    )


def with_containers(voyages: DataFrame, containers: DataFrame) -> DataFrame:
    """Add ``container_rows``, the distinct count (``numcontentores``) and the weight of all rows (``teutotal``)."""
    totals = count_distinct_ids(
        containers.withColumnRenamed("viagem_idviagem", "idviagem"),
        "idviagem",
        "idcontentor",
        "numcontentores",
        container_rows="count(*)",
        cents=f"sum({to_cents('pesocontentor')})",
    )
    weight_expr = f"{from_cents('cents')} AS teutotal"
    joined = voyages.join(totals, "idviagem", "left").selectExpr(
        "* EXCEPT (cents)", weight_expr
    )
    return joined.fillna(0, ["container_rows", "numcontentores", "teutotal"])


def with_measures(voyages: DataFrame, erp: Tables, rules: LoadRules) -> DataFrame:
    """Add the columns of ``with_fees`` and ``with_containers``, and their legacy counterparts.

    ``legacy_revenue`` and ``legacy_weight`` reproduce the fan-out from joining both child tables before
    aggregating: each fee is counted once per container row and each weight once per fee row.
    Multiplying by the row counts gives the same totals without computing the Cartesian product.
    """
    enriched = with_containers(
        with_fees(voyages, erp[FEES.name], rules), erp[CONTAINERS.name]
    )
    revenue_expr = usd_to_eur(
        "fee_usd * greatest(container_rows, 1)", rules.eur_per_usd
    )
    return enriched.selectExpr(
        "*",
        f"CAST({revenue_expr} AS decimal(28,2)) AS legacy_revenue",
        "CAST(teutotal * greatest(fee_rows, 1) AS decimal(28,2)) AS legacy_weight",
    )
