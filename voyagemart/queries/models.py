"""Machine learning models trained on ERP facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voyagemart.models.arrivals import forecast_arrivals
from voyagemart.models.duration import backtest_duration_model
from voyagemart.models.segments import segment_ships
from voyagemart.models.voyage_type import suggest_voyage_types
from voyagemart.plans.history import validate_feed
from voyagemart.queries.workspace import create_store, open_erp
from voyagemart.sources.inputs import FEED

# Arrivals on or after this date are held out from training.
TEST_START_DATE = date(2025, 1, 1)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each held-out voyage."""
    return backtest_duration_model(
        open_erp(spark, data_dir),
        create_store(spark, "duration-model"),
        TEST_START_DATE,
    )


def voyage_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the voyage type of history facts and held-out ERP facts, including the actual type for the latter."""
    erp = open_erp(spark, data_dir)
    return suggest_voyage_types(
        erp,
        validate_feed(erp.tables[FEED.name]),
        create_store(spark, "type-model"),
        TEST_START_DATE,
    )


def arrivals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast arrivals and fact rows for each month of the five-year planning horizon."""
    return forecast_arrivals(open_erp(spark, data_dir))


def ship_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ships into five segments by port call frequency, voyage duration and cargo volume."""
    return segment_ships(open_erp(spark, data_dir))
