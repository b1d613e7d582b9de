"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.small_port import make_feed_row
from tests.support import (
    plan_of,
    collect_sorted_rows,
    settings,
    shuffled_rows,
    spy_on_writes,
)
from voyagemart.jobs.refresh import refresh_mart
from voyagemart.operators.integrity import with_orphan_count
from voyagemart.operators.members import lookup_natural_key
from voyagemart.plans.erp import Erp
from voyagemart.plans.history import FeedMembers, history_facts, validate_feed
from voyagemart.plans.staging import map_staged_facts, build_staging_tables
from voyagemart.plans.star import MartStar
from voyagemart.queries import history, refresh, reports
from voyagemart.runtime.scratch import materialize
from voyagemart.schema import FACT, SHIP, VOYAGE_TYPE
from voyagemart.sources.inputs import InputFolder

# Simulate large data: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_table_scan(df, table_name):
    return "".join(
        line for line in plan_of(df).splitlines() if f"/{table_name}.parquet" in line
    )


def test_reports_prune_unused_tables_and_columns(spark, data_dir):
    revenue_df = reports.revenue_by_origin_country(spark, data_dir)
    assert not get_table_scan(revenue_df, "contentores")
    assert "ReadSchema: struct<idcondutor:bigint>" in get_table_scan(
        revenue_df, "condutor"
    )
    assert not get_table_scan(reports.trip_duration(spark, data_dir), "taxas")
    assert "taxa" not in get_table_scan(
        history.skipper_key_lookup(spark, data_dir), "historico"
    )


def test_natural_key_lookup_uses_skew_join_after_grouping_members_by_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "string(IF(id % 2 = 0, 0, id)) AS descricaotipoviagem"
    )
    members_df = spark.range(5000).selectExpr(
        "id AS idtipoviagem", "string(id) AS descricaotipoviagem"
    )
    with settings(spark, LARGE_CLUSTER_CONF):
        matched_df = lookup_natural_key(df, members_df, VOYAGE_TYPE).selectExpr(
            "max(id)", "count(idtipoviagem)"
        )
        assert matched_df.collect()[0][1] == 32_500
        assert "Join(skew=true)" in plan_of(matched_df)


def test_skewed_ship_and_skipper_keys_use_skew_joins_without_broadcast(
    spark, larger_data_dir
):
    tables = dict(InputFolder(spark, larger_data_dir))
    hot_keys = {
        key: f"IF(copy % 3 = 0, 1, {key})"
        for key in ("barco_idbarco", "condutor_idcondutor")
    }
    overrides = {
        column: F.expr(expr)
        for column, expr in {**hot_keys, "idviagem": "xxhash64(idviagem, copy)"}.items()
    }
    replicated_df = tables["viagem"].selectExpr("*", "explode(sequence(1, 9)) AS copy")
    tables["viagem"] = materialize(replicated_df.withColumns(overrides).repartition(8))
    with settings(spark, LARGE_CLUSTER_CONF):
        facts_df = Erp(tables).facts("idviagem").selectExpr("max(idviagem)")
        facts_df.collect()
        skew_join_keys = set(
            re.findall(r"Join\(skew=true\) \[(\w+)#", plan_of(facts_df))
        )
    assert skew_join_keys >= {
        "localizacao_idlocalizacao1",
        "idbarco",
        "idempresabarco",
        "idcondutor",
    }
    assert get_skew_join_keys(spark, Erp(tables).checked_voyages()) >= {
        "destination",
        "idbarco",
        "idcondutor",
    }


def get_skew_join_keys(spark, df):
    """Return the first key of each join in which adaptive query execution splits a skewed partition."""
    with settings(spark, LARGE_CLUSTER_CONF):
        agg_df = df.selectExpr("max(hash(*))")
        agg_df.collect()
        return set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan_of(agg_df)))


def test_skewed_ship_key_uses_skew_join_in_star_orphan_check_and_history_load(spark):
    ships = materialize(
        SHIP.conform(
            spark.range(5000).selectExpr(
                *(f"id AS {column}" for column in SHIP.columns)
            )
        )
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "hash(id) AS id", "IF(id % 3 = 0, 1, id % 5000) AS ship"
    )
    mart = {SHIP.name: ships, FACT.name: df.toDF(FACT.key, SHIP.foreign_key)}
    assert get_skew_join_keys(spark, MartStar(mart).facts("idviagem", "nomebarco")) == {
        SHIP.foreign_key
    }
    assert get_skew_join_keys(
        spark, with_orphan_count(mart[FACT.name], mart, [SHIP])
    ) == {SHIP.foreign_key}

    fields = {name: f"'{value}'" for name, value in make_feed_row(0).items()}
    fields |= {"linha": "id", **dict.fromkeys(SHIP.natural_key, "string(ship)")}
    validated_df = materialize(
        validate_feed(
            df.selectExpr(*(f"{value} AS {name}" for name, value in fields.items()))
        )
    )
    members = FeedMembers(validated_df, SHIP, ships, 5000, keep=materialize)
    assert get_skew_join_keys(spark, history_facts(validated_df, [members], {})) == {
        "nomebarco"
    }


def test_refresh_scans_voyages_twice_and_joins_ships_and_skippers_once(
    mart, port, monkeypatch
):
    plans = spy_on_writes(monkeypatch, plan_of)
    refresh_mart(mart, port)
    plan_text = "\n".join(plans)
    assert plan_text.count("/viagem.parquet") == 2
    assert (
        plan_text.count("Join [idbarco#") == plan_text.count("Join [idcondutor#") == 1
    )


def test_filtered_facts_shuffle_only_matching_fees_and_containers(spark, port):
    voyage_id = "IF(id < 40, 1, id) AS viagem_idviagem"
    df = spark.range(20_000).selectExpr(
        "id * 64 AS idcontentor", voyage_id, "1.00 AS valor", "2.00 AS pesocontentor"
    )
    erp = Erp({**port, "taxas": df, "contentores": df})
    with settings(spark, LARGE_CLUSTER_CONF):
        june_df = erp.facts(
            "receitataxas", "numcontentores", "teutotal", "mes", where="mes = 6"
        )
        # A single voyage's containers are still shuffled to many tasks, as one row per bitmap word of IDs.
        assert max(shuffled_rows(june_df)) == 40
    assert collect_sorted_rows(june_df) == [("34.40", 40, "80.00", 6)]


def test_staging_shuffles_only_fees_and_containers_of_staged_voyages(spark, port):
    voyage_id = "IF(id < 40, 1, id) AS viagem_idviagem"
    df = spark.range(20_000).selectExpr(
        "id * 64 AS idcontentor", voyage_id, "1.00 AS valor", "2.00 AS pesocontentor"
    )
    staging_tables = build_staging_tables(
        Erp({**port, "taxas": df, "contentores": df}, keep=materialize)
    )
    with settings(spark, LARGE_CLUSTER_CONF):
        facts_df = map_staged_facts(staging_tables).select(
            "idviagem", "receitataxas", "numcontentores", "teutotal"
        )
        assert max(shuffled_rows(facts_df)) == 40
    assert collect_sorted_rows(facts_df.filter("numcontentores > 0")) == [
        (1, "34.40", 40, "80.00")
    ]


def test_port_voyages_are_materialized_without_derived_columns(port, monkeypatch):
    writes = spy_on_writes(monkeypatch, lambda df: set(df.columns))
    actual = Erp(port, keep=materialize).port_voyages
    expected = Erp(port).checked_voyages().filter("to_port")
    assert actual.dtypes == expected.dtypes and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)
    [stored_columns] = writes
    assert not stored_columns & {
        "semestre",
        "ano",
        "mes",
        "dia",
        "numdias",
        "problems",
        "fate",
    }


def test_compaction_shuffles_facts_without_file_name_column(spark, port_dir):
    facts_df = refresh.mart_compaction(spark, port_dir)
    with settings(spark, LARGE_CLUSTER_CONF):
        plan = spark._jvm.PythonSQLUtils.explainString(
            facts_df._jdf.queryExecution(), "formatted"
        )
    shuffle_columns = [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]
    fact_shuffles = [columns for columns in shuffle_columns if FACT.key in columns]
    assert len(fact_shuffles) == 5 and not any(
        "file" in columns for columns in fact_shuffles
    )
