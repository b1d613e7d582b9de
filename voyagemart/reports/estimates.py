"""Approximate reports built on fixed-size sketches, for metrics that need a full shuffle to compute exactly."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.amounts import from_cents, to_cents
from voyagemart.functions.sql import exprs, union_all
from voyagemart.operators.joins import salted_join
from voyagemart.plans.erp import Erp
from voyagemart.plans.history import bound_for_port
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.sources.inputs import CONTAINERS

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a normalized rank error below 0.05%.
_KLL_SIZE = 8192
# Merge large sketches in two stages, first per group of partitions, so that no single task merges them all.
_PARTITION_GROUP_SQL = "spark_partition_id() div 256 AS bundle"


def estimate_fleet_distinct_counts(erp: Erp) -> DataFrame:
    """Count voyages and estimate distinct ships, skippers and containers overall, by year, and by year and country.

    Distinct counts are not additive, so subtotals merge the HyperLogLog sketches from the finest grain.
    """
    id_columns = {
        "ships": "idbarco",
        "skippers": "idcondutor",
        "containers": "idcontentor",
    }
    entity_ids_df = union_all(
        [
            erp.facts("ano", "pais", "idbarco", "idcondutor"),
            _join_containers_to_facts(erp, "ano", "pais"),
        ]
    )
    sketch_exprs = (
        f"hll_sketch_agg({column}, {_HLL_PRECISION}) AS {name}"
        for name, column in id_columns.items()
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in id_columns
    )
    return (
        entity_ids_df.groupBy("ano", "pais")
        .agg(*exprs("count(idbarco) AS voyages", *sketch_exprs))
        .rollup("ano", "pais")
        .agg(
            *exprs(
                "2 - bit_count(grouping_id()) AS depth",
                "sum(voyages) AS voyages",
                *estimate_exprs,
            )
        )
        .selectExpr("depth", "ano", "pais", "voyages", *id_columns)
    )


def estimate_container_weight_quantiles(erp: Erp) -> DataFrame:
    """Summarize non-null container weights per voyage type: count, exact min and max, and approximate p50/p90/p99."""
    quantile_exprs = (
        from_cents(
            f"kll_sketch_get_quantile_bigint(cents, {percentile / 100})",
            "decimal(12,2)",
        )
        + f" AS p{percentile}"
        for percentile in (50, 90, 99)
    )
    return (
        _join_containers_to_facts(erp, "descricaotipoviagem")
        .filter("pesocontentor IS NOT NULL")
        .selectExpr(
            "descricaotipoviagem AS tipoviagem", "pesocontentor", _PARTITION_GROUP_SQL
        )
        .groupBy("tipoviagem", "bundle")
        .agg(
            *exprs(
                "count(*) AS weighed",
                "min(pesocontentor) AS min_weight",
                "max(pesocontentor) AS max_weight",
                f"kll_sketch_agg_bigint({to_cents('pesocontentor')}, {_KLL_SIZE}) AS cents",
            )
        )
        .groupBy("tipoviagem")
        .agg(
            *exprs(
                "sum(weighed) AS weighed",
                "min(min_weight) AS min_weight",
                "max(max_weight) AS max_weight",
                f"kll_merge_agg_bigint(cents, {_KLL_SIZE}) AS cents",
            )
        )
        .selectExpr("* EXCEPT (cents)", *quantile_exprs)
    )


def estimate_frequent_ships(
    feed_df: DataFrame, share: float = 0.001, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ship names that appear in at least ``share`` of the feed rows bound for the port.

    False positives are possible, but never below half of ``share``. The frequent-items sketch is
    sized so that the frequency error is at most a quarter of ``share``.
    """
    max_items_tracked = ceil(12 / share)
    return (
        feed_df.filter(bound_for_port(rules))
        .selectExpr("coalesce(nomebarco, '') AS name", _PARTITION_GROUP_SQL)
        .groupBy("bundle")
        .agg(
            *exprs(
                f"approx_top_k_accumulate(name, {max_items_tracked}) AS names",
                "count(*) AS total_rows",
            )
        )
        # Group by a constant: without a key, Spark also runs the combine on empty partitions, where it fails.
        .groupBy(F.lit(True))
        .agg(
            *exprs(
                f"approx_top_k_combine(names, {max_items_tracked}) AS names",
                "sum(total_rows) AS total_rows",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(names, {ceil(2 / share)})) AS (nomebarco, estimated_rows)",
            "total_rows",
        )
        .filter(f"estimated_rows >= {0.75 * share} * total_rows")
    )


def _join_containers_to_facts(erp: Erp, *attributes: str) -> DataFrame:
    """Join fact attributes onto container rows. The join is salted because a catch-all voyage can skew the key."""
    containers_df = erp.tables[CONTAINERS.name].withColumnRenamed(
        "viagem_idviagem", "idviagem"
    )
    return salted_join(containers_df, erp.facts("idviagem", *attributes), "idviagem")
