"""Tests for the models against their baselines on held-out voyages, and on synthetic edge cases."""

from datetime import date

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows
from voyagemart.models.arrivals import forecast_arrivals
from voyagemart.models.duration import backtest_duration_model
from voyagemart.models.segments import segment_ships
from voyagemart.models.voyage_type import fit_type_model, predict_types
from voyagemart.plans.star import FlatStar
from voyagemart.queries import models
from voyagemart.queries.mart_sql import ERP, FEED

DURATIONS = (
    "idviagem bigint, idorigem bigint, tipobarco string, datacompleta date, numdias int"
)


def compute_least_squares_forecast(arrivals):
    months = np.array([day.year * 12 + day.month - 1 for day in arrivals])
    n_observed = months.max() - months.min() + 1
    t = months.min() + np.arange(n_observed + 60)
    design_matrix = np.column_stack([t - t[0], np.eye(12)[t % 12]])
    coefficients = np.linalg.lstsq(
        design_matrix[:n_observed], np.bincount(months - months.min()), rcond=None
    )[0]
    forecast = np.maximum(design_matrix[n_observed:] @ coefficients, 0)
    return np.column_stack(
        [
            t[n_observed:] // 12,
            t[n_observed:] % 12 + 1,
            forecast,
            len(months) + forecast.cumsum(),
        ]
    )


def test_duration_model_outperforms_origin_median_baseline(
    spark, larger_data_dir, larger_sql
):
    [(holdout_count, baseline_mae)] = larger_sql.sql(
        f"""WITH {ERP}, train AS (FROM fact WHERE numdias >= 0 AND ano < 2025)
        SELECT count(*), avg(abs(numdias - coalesce(days, (SELECT median(numdias) FROM train))))
        FROM fact LEFT JOIN (SELECT idorigem, median(numdias) AS days FROM train GROUP BY 1) USING (idorigem)
        WHERE numdias >= 0 AND ano >= 2025"""
    ).fetchall()
    _, actual, predicted = np.array(
        models.trip_duration_model(spark, larger_data_dir).collect()
    ).T
    assert len(actual) == holdout_count and predicted.min() >= 0
    assert np.abs(actual - predicted).mean() < baseline_mae


def test_duration_model_handles_unseen_categories_without_target_leakage(spark, mart):
    train_rows = [(n, 1, "Tanque", "2024-01-01", 10) for n in range(3)] + [
        (3, 2, None, "2024-01-01", 0)
    ]
    holdout_rows = [
        (10, 1, "unseen", "2025-01-01", 510),
        (11, 9, None, "2025-01-01", 510),
        (12, 1, None, "2025-01-01", -1),
    ]
    result = backtest_duration_model(
        FlatStar(create_df(spark, DURATIONS, train_rows + holdout_rows)),
        mart,
        models.TEST_START_DATE,
    )
    assert collect_sorted_rows(result) == [(10, 510, 10.0), (11, 510, 10.0)]
    assert (
        mart.current().notes["model_error"]
        == mart.current().notes["baseline_error"]
        == 500
    )


def test_duration_predictions_are_null_without_training_data(spark, mart):
    star = FlatStar(create_df(spark, DURATIONS, [(1, 1, "Tanque", "2025-01-01", 4)]))
    assert collect_sorted_rows(
        backtest_duration_model(star, mart, models.TEST_START_DATE)
    ) == [(1, 4, None)]


def test_type_model_matches_or_outperforms_ship_type_mode_baseline(
    spark, larger_data_dir, larger_sql
):
    [(holdout_count, baseline_accuracy, history_fact_count)] = larger_sql.sql(
        f"""WITH {ERP}, {FEED}
        SELECT count(*), avg(coalesce(tipoviagem = usual, false)::INT), (SELECT count(*) FROM loaded)
        FROM fact f LEFT JOIN (SELECT tipobarco, mode(tipoviagem) AS usual FROM fact WHERE ano < 2025 GROUP BY 1) t
             ON t.tipobarco IS NOT DISTINCT FROM f.tipobarco
        WHERE ano >= 2025 AND tipoviagem IS NOT NULL"""
    ).fetchall()
    rows = models.voyage_type_model(spark, larger_data_dir).collect()
    is_correct = [
        row.actual_type == row.predicted_type for row in rows if row.source == "erp"
    ]
    assert (len(is_correct), len(rows) - len(is_correct)) == (
        holdout_count,
        history_fact_count,
    )
    assert all(row.predicted_type is not None for row in rows)
    assert np.mean(is_correct) >= baseline_accuracy


def test_duration_bucket_overrides_ship_type_only_with_sufficient_support(spark, mart):
    train_rows = (
        [("Tanque", 5, "granel")] * 100
        + [("Tanque", 60, "longo")] * 30
        + [("Tanque", 20, "longo"), (None, -2, "")]
    )
    model = fit_type_model(
        create_df(
            spark, "tipobarco string, numdias int, actual_type string", train_rows
        ),
        mart,
    )
    expected = [
        (None, 9, ""),
        ("Tanque", 20, "granel"),
        ("Tanque", 60, "longo"),
        ("unseen", 60, "granel"),
    ]
    predictions_df = predict_types(
        create_df(
            spark, "tipobarco string, numdias int", [row[:2] for row in expected]
        ),
        model,
    )
    assert collect_sorted_rows(predictions_df.drop("baseline_type")) == expected


def test_forecast_matches_least_squares_fit(spark, data_dir, sql):
    arrivals = [
        day
        for (day,) in sql.sql(f"WITH {ERP} SELECT datacompleta FROM fact").fetchall()
    ]
    assert np.allclose(
        collect_sorted_rows(models.arrivals_forecast(spark, data_dir)),
        compute_least_squares_forecast(arrivals),
    )


def test_forecast_fills_missing_months_clips_at_zero_and_requires_two_years(spark):
    def collect_forecast(arrivals):
        return collect_sorted_rows(
            forecast_arrivals(
                FlatStar(create_df(spark, "datacompleta date", zip(arrivals)))
            )
        )

    declining_arrivals = (
        [date(2020, 11, 5)] * 40
        + [date(2021, 3, 1)] * 9
        + [date(2022, 9, 30), date(2022, 10, 1)]
    )
    assert np.allclose(
        collect_forecast(declining_arrivals),
        compute_least_squares_forecast(declining_arrivals),
    )
    assert collect_forecast(declining_arrivals[:-1]) == collect_forecast([]) == []


def test_five_segments_explain_most_of_the_variance(spark, larger_data_dir, larger_sql):
    activity_query = f"WITH {ERP} SELECT idbarco, count(*), avg(numdias), avg(numcontentores) FROM fact GROUP BY 1 ORDER BY 1"
    ships = np.array(
        collect_sorted_rows(models.ship_activity_segments(spark, larger_data_dir))
    )
    assert np.allclose(ships[:, :4], larger_sql.sql(activity_query).fetchall())
    features = np.column_stack(
        [np.log1p(ships[:, 1]), ships[:, 2], np.log1p(ships[:, 3])]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(ships[:, 4]) == set(range(5))
    clusters = [features[ships[:, 4] == segment] for segment in range(5)]
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.6 * features.size
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_assigns_one_segment_per_distinct_point_up_to_five(spark, distinct_points):
    durations = [10**n for n in range(distinct_points)] + [1] * (
        200 if distinct_points else 0
    )
    facts_df = create_df(
        spark,
        "idbarco bigint, numdias int, numcontentores int",
        [(n, d, 0) for n, d in enumerate(durations)],
    )
    segments = collect_sorted_rows(
        segment_ships(FlatStar(facts_df)).select("segment", "mean_days").distinct()
    )
    assert [segment for segment, _ in segments] == list(range(distinct_points))
