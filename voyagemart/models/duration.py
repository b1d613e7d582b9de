"""Predict voyage duration from features known at departure.

Duration is distance divided by speed, so the model is multiplicative: days per origin times a pace factor
per ship type. Both are medians, fitted sequentially, which keeps absolute error low and is robust to mistyped
dates. The fact table is scanned once and aggregated into counts per origin, ship type and duration.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs, literal
from voyagemart.jobs.load import loading
from voyagemart.operators.joins import null_safe_join
from voyagemart.operators.quantiles import build_histogram, compute_percentiles
from voyagemart.plans.star import Star
from voyagemart.runtime.scratch import materialize
from voyagemart.schema import Table
from voyagemart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

SHIP_TYPE_PACE = Table("ship_type_pace", {"tipobarco": "string", "pace": "double"})
ORIGIN_DAYS = Table(
    "origin_days",
    {"idorigem": "bigint", "standard_days": "double", "median_days": "double"},
)

# Shrink each ship type's pace towards 1 by adding this many pseudo-observations with a pace of 1.
_PRIOR_PSEUDOCOUNT = 20


def fit_duration_model(voyages: DataFrame, model_store: TableStore) -> Snapshot:
    """Fit on ``idorigem``, ``tipobarco`` and ``numdias``, and publish the model as a new version in ``model_store``."""
    with loading(model_store, "duration model", empty=True) as load:
        model = load.draft
        counts = build_histogram(voyages, ["idorigem", "tipobarco"], "numdias")
        median_expr = "percentile(numdias, 0.5, frequency)"
        counts = load.staging.keep(
            counts.selectExpr(
                "*", f"{median_expr} OVER (PARTITION BY idorigem) AS median_days"
            )
        )
        durations = counts.groupBy("numdias").agg(*exprs("sum(frequency) AS frequency"))
        model.notes["overall_median_days"] = durations.selectExpr(median_expr).first()[
            0
        ]

        ratios = counts.filter("median_days > 0").selectExpr(
            "*", "numdias / median_days AS relative"
        )
        paces = compute_percentiles(
            ratios,
            ["tipobarco"],
            "relative",
            {"observed": 50},
            "sum(frequency) AS voyages",
        )
        smoothed_pace = f"(observed * voyages + {_PRIOR_PSEUDOCOUNT}) / (voyages + {_PRIOR_PSEUDOCOUNT}) AS pace"
        model.replace(SHIP_TYPE_PACE, paces.selectExpr("tipobarco", smoothed_pace))

        adjusted = null_safe_join(counts, model.read(SHIP_TYPE_PACE), ["tipobarco"])
        adjusted = adjusted.selectExpr("*", "numdias / coalesce(pace, 1) AS days")
        model.replace(
            ORIGIN_DAYS,
            compute_percentiles(
                adjusted, ["idorigem", "median_days"], "days", {"standard_days": 50}
            ),
        )
    return model_store.current()


def predict_durations(voyages: DataFrame, model: Snapshot) -> DataFrame:
    """Add ``predicted_days`` and ``baseline_days``, the unadjusted origin median. Both are null for an empty model."""
    overall_median = f"double({literal(model.notes['overall_median_days'])})"
    return (
        null_safe_join(voyages, model.read(SHIP_TYPE_PACE), ["tipobarco"])
        .join(model.read(ORIGIN_DAYS), "idorigem", "left")
        .selectExpr(
            *voyages.columns,
            f"coalesce(standard_days, {overall_median}) * coalesce(pace, 1) AS predicted_days",
            f"coalesce(median_days, {overall_median}) AS baseline_days",
        )
    )


def backtest_duration_model(
    star: Star, model_store: TableStore, split_date: date
) -> DataFrame:
    """Fit on arrivals before ``split_date`` and predict those on or after it with the saved model.

    The mean absolute errors of the model and the baseline are logged and saved in the store's notes.
    """
    facts = star.facts("idviagem", "idorigem", "tipobarco", "datacompleta", "numdias")
    voyages = materialize(facts.filter("numdias >= 0"))
    model = fit_duration_model(
        voyages.filter(f"datacompleta < {literal(split_date)}"), model_store
    )
    predictions = predict_durations(
        voyages.filter(f"datacompleta >= {literal(split_date)}"), model
    )
    metrics = predictions.selectExpr(
        "avg(abs(predicted_days - numdias)) AS model_error",
        "avg(abs(baseline_days - numdias)) AS baseline_error",
    ).first()
    model_store.annotate(metrics.asDict())
    log.info("duration model: mean absolute error %s days, baseline %s", *metrics)
    return predictions.selectExpr(
        "idviagem", "numdias AS actual_days", "predicted_days"
    )
