"""Port fee revenue reports. Revenue is in euros, rounded once per voyage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.amounts import amount_total, safe_divide
from voyagemart.functions.dates import calendar_columns
from voyagemart.functions.sql import exprs
from voyagemart.operators.ordering import with_running_total
from voyagemart.plans import cube, history
from voyagemart.plans.star import FlatStar, Star
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.scratch import checkpoint
from voyagemart.schema import ORIGIN, SOURCES

MONTH_AND_COUNTRY = ("ano", "mes", "pais")


def aggregate_revenue(star: Star, *attributes: str) -> DataFrame:
    """Aggregate ``revenue`` and the number of ``voyages`` by the given attributes."""
    return cube.browse(star, attributes, ["receitataxas", cube.FACT_ROWS]).toDF(
        *attributes, "revenue", "voyages"
    )


def by_origin_country(star: Star) -> DataFrame:
    """Aggregate revenue and voyages by origin country. Null and empty countries form separate groups."""
    return aggregate_revenue(star, "pais")


def aggregate_monthly_feed_revenue(
    feed_df: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate revenue and voyages from a history feed's facts by arrival month and origin country."""
    facts_df = (
        history.validate_feed(feed_df, rules)
        .filter(history.IS_LOADED)
        .selectExpr("*", *calendar_columns("datacompleta"))
    )
    return aggregate_revenue(FlatStar(facts_df), *MONTH_AND_COUNTRY)


def aggregate_by_country_and_source(
    facts_df: DataFrame, origins_df: DataFrame
) -> DataFrame:
    """Aggregate revenue by origin country, pivoted by source, with an extra row for facts with no matching origin."""
    source_columns = [f"{source}_revenue" for source in SOURCES]
    origin_totals_df = facts_df.groupBy(
        *exprs(f"{ORIGIN.foreign_key} AS {ORIGIN.key}")
    ).agg(
        *exprs(
            *(
                f"sum(receitataxas) FILTER (WHERE source = '{source}') AS {source}_revenue"
                for source in SOURCES
            ),
            "sum(receitataxas) AS revenue",
            "count(*) AS fact_rows",
        )
    )
    total_exprs = (
        f"{amount_total(column)} AS {column}" for column in (*source_columns, "revenue")
    )
    return (
        origin_totals_df.join(
            origins_df.selectExpr(ORIGIN.key, "pais", "true AS known"),
            ORIGIN.key,
            "left",
        )
        .groupBy(*exprs("known IS NOT NULL AS origin_known", "pais"))
        .agg(*exprs(*total_exprs, "sum(fact_rows) AS fact_rows"))
    )


def by_voyage_type(star: Star) -> DataFrame:
    """Return revenue, revenue per voyage and share of total revenue for each voyage type."""
    type_totals_df = checkpoint(aggregate_revenue(star, "descricaotipoviagem"))
    return type_totals_df.withColumn(
        "total", type_totals_df.selectExpr("sum(revenue)").scalar()
    ).selectExpr(
        "descricaotipoviagem AS tipoviagem",
        "voyages",
        "revenue",
        f"{safe_divide('revenue', 'voyages')} AS revenue_per_voyage",
        f"{safe_divide('revenue', 'total')} AS revenue_share",
    )


def semester_crosstab(star: Star) -> DataFrame:
    """Pivot revenue and voyages by semester for each origin and year. A semester without facts is null, not 0."""
    pivot_exprs = (
        f"max({measure}) FILTER (WHERE semestre = {semester}) AS {measure}_s{semester}"
        for semester in (1, 2)
        for measure in ("revenue", "voyages")
    )
    return (
        aggregate_revenue(star, "idorigem", "ano", "nomeporto", "semestre")
        .groupBy("idorigem", "ano", "nomeporto")
        .agg(*exprs(*pivot_exprs, f"{amount_total('revenue')} AS revenue_year"))
    )


def year_over_year(star: Star) -> DataFrame:
    """Return monthly revenue per origin country, with year-to-date totals and year-over-year growth."""
    ytd_expr = "sum(revenue) OVER (PARTITION BY pais, ano ORDER BY mes)"
    prior_year_expr = "max(revenue) OVER (PARTITION BY pais, mes ORDER BY ano RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return (
        aggregate_revenue(star, "pais", "ano", "mes")
        .selectExpr(
            "* EXCEPT (voyages)",
            f"CAST({ytd_expr} AS decimal(28,2)) AS revenue_ytd",
            f"IF(ano IS NULL, NULL, {prior_year_expr}) AS revenue_prior_year",
        )
        .selectExpr(
            "*",
            f"{safe_divide('revenue - revenue_prior_year', 'revenue_prior_year')} AS growth",
        )
    )


def top_ships_per_company(star: Star, places: int = 3) -> DataFrame:
    """Return the top ``places`` ships by revenue for each company and year, breaking ties by lowest id.

    Spark also applies the limit on ``place`` before the shuffle, so even a large company shuffles only
    a few ships per task for ranking.
    """
    rank_expr = "row_number() OVER (PARTITION BY idempresabarco, ano ORDER BY revenue DESC, idbarco) AS place"
    return (
        aggregate_revenue(star, "idempresabarco", "ano", "idbarco", "nomebarco")
        .selectExpr(
            "idempresabarco",
            "ano",
            rank_expr,
            "idbarco",
            "nomebarco",
            "revenue",
            "voyages",
        )
        .filter(f"place <= {places}")
    )


def ship_concentration(star: Star) -> DataFrame:
    """Rank all ships by revenue, with the cumulative revenue and cumulative share at each rank."""
    ship_revenue_df = aggregate_revenue(star, "idbarco").drop("voyages")
    return with_running_total(
        ship_revenue_df, [F.desc("revenue"), "idbarco"], "revenue"
    ).selectExpr(
        "idbarco",
        "place",
        "revenue",
        "running_total AS running_revenue",
        f"{safe_divide('running_total', 'grand_total')} AS running_share",
    )
