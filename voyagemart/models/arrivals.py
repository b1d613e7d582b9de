"""Forecast monthly arrivals and the resulting growth of the fact table."""

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs
from voyagemart.plans.star import Star

# Each calendar month must occur at least twice to separate seasonality from trend.
MIN_MONTHS = 24


def forecast_arrivals(star: Star, horizon_months: int = 60) -> DataFrame:
    """Forecast arrivals, clipped at 0, and the cumulative fact row count for each month after the last arrival.

    Fits a linear trend and twelve seasonal intercepts to the monthly counts by least squares, treating
    missing months as 0. The closed-form solution needs only the arrivals per calendar month and the
    sum of their month indices. Returns no rows if the series is shorter than ``MIN_MONTHS``.
    """
    season_counts = ", ".join(f"count_if(season = {season})" for season in range(12))
    series_stats = (
        star.facts("datacompleta")
        .selectExpr(
            "month(datacompleta) - 1 AS season", "year(datacompleta) * 12 + season AS t"
        )
        .agg(
            *exprs(
                f"array({season_counts}) AS per_season",
                "count(t) AS today",
                "sum(t) AS sum_t",
                "min(t) AS first_t",
                "max(t) AS last_t",
            )
        )
        .filter(f"last_t - first_t + 1 >= {MIN_MONTHS}")
    )
    # A season recurs every twelve months from month t, so the mean and variance of its month index have closed forms.
    seasons = """
        transform(sequence(first_t, first_t + 11), t -> named_struct(
            'years', (last_t - t) div 12 + 1,
            'mean_t', t + 6 * ((last_t - t) div 12),
            'voyages', per_season[t % 12]))"""
    sum_cross_products = (
        "sum_t - aggregate(seasons, 0L, (total, s) -> total + s.voyages * s.mean_t)"
    )
    sum_squares = "aggregate(seasons, 0L, (total, s) -> total + 12 * s.years * (s.years * s.years - 1))"
    season = "seasons[(t - first_t) % 12]"
    forecast = f"greatest({season}.voyages / {season}.years + slope * (t - {season}.mean_t), 0D)"
    return (
        series_stats.selectExpr("*", f"{seasons} AS seasons")
        .selectExpr("*", f"try_divide({sum_cross_products}, {sum_squares}) AS slope")
        .selectExpr(
            "*",
            f"transform(sequence(last_t + 1, last_t + {horizon_months}), t -> {forecast}) AS forecasts",
        )
        .selectExpr("*", "posexplode(forecasts) AS (step, forecast_voyages)")
        .selectExpr(
            "int((last_t + step + 1) div 12) AS ano",
            "(last_t + step + 1) % 12 + 1 AS mes",
            "forecast_voyages",
            "aggregate(slice(forecasts, 1, step + 1), double(today), (total, n) -> total + n) AS forecast_fact_rows",
        )
    )
