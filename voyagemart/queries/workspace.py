"""Helpers for opening query inputs and creating scratch table stores and marts."""

from pyspark.sql import SparkSession

from voyagemart.jobs.dimensions import upsert_dimensions
from voyagemart.jobs.erp import build_erp_mart
from voyagemart.jobs.refresh import refresh_mart
from voyagemart.plans.erp import Erp
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.scratch import new_scratch_path
from voyagemart.schema import Tables
from voyagemart.sources.inputs import InputFolder
from voyagemart.sources.store import Snapshot, TableStore, open_mart


def open_erp(spark: SparkSession, data_dir: str) -> Erp:
    """Open the ERP tables in an input folder with the default load rules."""
    return Erp(InputFolder(spark, data_dir))


def create_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty table store in the shared scratch directory."""
    return TableStore(spark, new_scratch_path(spark, label))


def create_mart(spark: SparkSession) -> TableStore:
    """Create an empty mart in the shared scratch directory."""
    return open_mart(spark, new_scratch_path(spark, "mart"))


def create_mart_with_dimensions(spark: SparkSession, dimensions: Tables) -> TableStore:
    """Create a mart with the given dimensions and no facts."""
    mart = create_mart(spark)
    upsert_dimensions(mart, dimensions)
    return mart


def create_erp_mart(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a mart from the ERP source only."""
    mart = create_mart(spark)
    build_erp_mart(mart, InputFolder(spark, data_dir), stage=False)
    return mart


def create_full_mart(
    spark: SparkSession, data_dir: str, rules: LoadRules = DEFAULT_RULES
) -> Snapshot:
    """Create a mart from all three sources and return its published snapshot."""
    return refresh_mart(create_mart(spark), InputFolder(spark, data_dir), rules)
