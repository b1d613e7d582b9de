"""Predict a voyage type for history facts, which have no type in the feed.

The model is a three-level decision table: the most frequent type overall, per ship type, and per ship
type and duration band. Band counts are smoothed towards the ship type's distribution, so a band overrides
it only with enough evidence. Training aggregates the facts once, regardless of the number of categories.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs, literal, union_all
from voyagemart.jobs.load import loading
from voyagemart.operators.joins import null_safe_join
from voyagemart.operators.quantiles import build_histogram
from voyagemart.plans import history
from voyagemart.plans.star import Star
from voyagemart.runtime.concurrency import run_concurrently
from voyagemart.runtime.scratch import materialize
from voyagemart.schema import Table
from voyagemart.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

TYPE_BY_SHIP_TYPE = Table(
    "type_by_ship_type",
    {"tipobarco": "string", "usual_type": "string", "usual_share": "double"},
)
TYPE_BY_DURATION_BAND = Table(
    "type_by_duration_band",
    {"tipobarco": "string", "band": "bigint", "likely_type": "string"},
)

# Logarithmic duration bands: each is about 25% wider than the previous one.
_DURATION_BAND_SQL = "floor(log(1.25, greatest(numdias, 0) + 1)) AS band"
# Smoothing pseudocount: voyages added to each band, following its ship type's distribution of voyage types.
_PRIOR_VOYAGES = 20


def fit_type_model(voyages: DataFrame, model_store: TableStore) -> Snapshot:
    """Fit on ``tipobarco``, ``numdias`` and ``actual_type``, and publish a new version to ``model_store``."""
    with loading(model_store, "voyage type model", empty=True) as load:
        model = load.draft
        counts = load.staging.keep(
            build_histogram(
                voyages.selectExpr("*", _DURATION_BAND_SQL),
                ["tipobarco", "band"],
                "actual_type",
            )
        )
        overall_counts = counts.groupBy("actual_type").agg(
            *exprs("sum(frequency) AS voyages")
        )
        priors = (
            counts.groupBy("tipobarco", "actual_type")
            .agg(*exprs("sum(frequency) AS voyages"))
            .selectExpr(
                "*", "voyages / sum(voyages) OVER (PARTITION BY tipobarco) AS share"
            )
        )
        most_frequent, _ = run_concurrently(
            load.spark,
            _select_top_type(overall_counts, [], "voyages").first,
            partial(
                model.replace,
                TYPE_BY_SHIP_TYPE,
                _select_top_type(priors, ["tipobarco"], "share").toDF(
                    *TYPE_BY_SHIP_TYPE.columns
                ),
            ),
        )
        model.notes["commonest_type"] = most_frequent.best_type

        # The majority type gets its prior score even in a band where it never occurs, so a rule must exceed that score.
        candidates = null_safe_join(
            null_safe_join(counts, priors, ["tipobarco", "actual_type"]),
            model.read(TYPE_BY_SHIP_TYPE),
            ["tipobarco"],
        )
        score_sql = f"frequency + {_PRIOR_VOYAGES} * share"
        band_rules = _select_top_type(
            candidates.filter(f"{score_sql} > {_PRIOR_VOYAGES} * usual_share"),
            ["tipobarco", "band"],
            score_sql,
        )
        model.replace(
            TYPE_BY_DURATION_BAND,
            band_rules.withColumnRenamed("best_type", "likely_type"),
        )
    return model_store.current()


def predict_types(voyages: DataFrame, model: Snapshot) -> DataFrame:
    """Add ``predicted_type`` and ``baseline_type`` (the mode for the ship type). Both are null for an empty model."""
    default_type = literal(model.notes["commonest_type"])
    with_band_rules = null_safe_join(
        voyages.selectExpr("*", _DURATION_BAND_SQL),
        model.read(TYPE_BY_DURATION_BAND),
        ["tipobarco", "band"],
    )
    return null_safe_join(
        with_band_rules, model.read(TYPE_BY_SHIP_TYPE), ["tipobarco"]
    ).selectExpr(
        *voyages.columns,
        f"coalesce(likely_type, usual_type, {default_type}) AS predicted_type",
        f"coalesce(usual_type, {default_type}) AS baseline_type",
    )


def suggest_voyage_types(
    star: Star, validated_feed: DataFrame, model_store: TableStore, test_start: date
) -> DataFrame:
    """Fit on labeled arrivals before ``test_start``, then predict types for the rest and for all history facts.

    Model and baseline accuracy on the test set are logged and published in the store's notes.
    """
    features = ("tipobarco", "numdias")
    facts = star.facts("idviagem", "descricaotipoviagem", "datacompleta", *features)
    labeled_df = facts.toDF(
        "source_id", "actual_type", "datacompleta", *features
    ).filter("actual_type IS NOT NULL")
    labeled_df = materialize(labeled_df)
    model = fit_type_model(
        labeled_df.filter(f"datacompleta < {literal(test_start)}"), model_store
    )

    test_df = labeled_df.filter(f"datacompleta >= {literal(test_start)}").selectExpr(
        "*", "'erp' AS source"
    )
    metric_cols = {
        "model_accuracy": "predicted_type",
        "baseline_accuracy": "baseline_type",
    }
    accuracy = (
        predict_types(test_df, model)
        .selectExpr(
            *(
                f"avg(int({prediction_col} = actual_type)) AS {metric}"
                for metric, prediction_col in metric_cols.items()
            )
        )
        .first()
    )
    model_store.annotate(accuracy.asDict())
    log.info("voyage type model: accuracy %s, baseline %s", *accuracy)

    unlabeled_df = validated_feed.filter(history.IS_LOADED).selectExpr(
        "'history' AS source", "linha AS source_id", *features
    )
    predictions = predict_types(union_all([test_df, unlabeled_df]), model)
    return predictions.selectExpr(
        "source", "source_id", "actual_type", "predicted_type"
    )


def _select_top_type(
    candidates: DataFrame, group_cols: Sequence[str], score_sql: str
) -> DataFrame:
    """Return each group's highest-scoring ``best_type`` and its ``best_score``, breaking ties alphabetically."""
    best_type_sql = (
        f"min_by(actual_type, struct(-({score_sql}), actual_type)) AS best_type"
    )
    return candidates.groupBy(*group_cols).agg(
        *exprs(best_type_sql, f"max({score_sql}) AS best_score")
    )
