"""Tests for the load jobs on the small port dataset, using hand-calculated expected values."""

import json
from collections import ChainMap

import pytest

from tests.small_port import TABLES, make_feed_row
from tests.support import (
    MULTI_PARTITION_CONF,
    to_multiset,
    create_df,
    collect_sorted_rows,
    settings,
)
from voyagemart.functions.sql import exprs
from voyagemart.jobs.erp import (
    CHANGES,
    append_erp,
    build_erp_mart_strictly,
    load_erp,
    merge_erp,
    stage_erp,
)
from voyagemart.jobs.history import FILE_VALIDATION_RESULTS, ingest_history
from voyagemart.jobs.load import LoadFailed, loading
from voyagemart.jobs.maintenance import compact_mart, compact_recent_folders
from voyagemart.jobs.refresh import refresh_mart
from voyagemart.plans.erp import Erp
from voyagemart.plans.preview import MartPreview
from voyagemart.plans.star import MartStar
from voyagemart.queries.refresh import mart_compaction
from voyagemart.queries.refresh_sql import FULL_REFRESH
from voyagemart.rules import LEGACY_RULES
from voyagemart.runtime.scratch import Scratch
from voyagemart.schema import (
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    LINEAGE,
    MEASURES,
    STAR_TABLES,
    Table,
)
from voyagemart.sources.inputs import FEED, FEES, VOYAGES, InputFolder


def collect_star_tables(snapshot):
    return {
        table.name: collect_sorted_rows(snapshot.read(table)) for table in STAR_TABLES
    }


def with_voyages(inputs, spark, voyages):
    return ChainMap({VOYAGES.name: create_df(spark, VOYAGES, voyages)}, inputs)


def test_loads_dimensions_from_all_three_sources(port_mart):
    assert collect_sorted_rows(port_mart["tempo"]) == [
        (1, "2024-06-30", 1, 2024, 6, 30),
        (2, "2024-07-01", 2, 2024, 7, 1),
        (3, "2024-08-02", 2, 2024, 8, 2),
    ]
    assert collect_sorted_rows(
        port_mart["localizacaoorigem"], "idorigem", "nomeporto"
    ) == [
        (1, "Porto - Vigo - Espanha"),
        (2, "Porto - Roterdao - Holanda"),
        (3, None),
        (4, "Porto - Bilbau - Espanha"),
        (5, "Porto - Brest - Franca"),
    ]
    assert collect_sorted_rows(
        port_mart["barco"], "idbarco", "nomebarco", "tamanhobarco", "paisbarco"
    ) == [
        (1, "Aurora", "120.46", "Portugal"),
        (2, "Boreal", "0.00", "Espanha"),
        (3, "Cirro", "0.00", "Desconhecido"),
        (50, "é" * 20, None, None),
    ]
    assert collect_sorted_rows(
        port_mart["condutor"], "idcondutor", "nomecondutor", "sexo"
    ) == [
        (1, "Alex Costa", "U"),
        (2, "Alex Costa", "F"),
        (3, "Sam Reis", "U"),
    ]
    assert collect_sorted_rows(port_mart["empresabarco"])[1] == (
        2,
        "Empresa Desconhecida",
        "N/A",
        "N/A",
    )
    assert collect_sorted_rows(port_mart["tipoviagem"]) == [
        (1, "carga"),
        (2, "lastro"),
        (3, "mista"),
        (4, "Viagem CSV"),
    ]


def test_loads_facts_from_all_three_sources(port_mart):
    assert collect_sorted_rows(
        port_mart[FACT.name], FACT.key, "source", "source_id", *MEASURES, *FOREIGN_KEYS
    ) == [
        (1, "erp", 1, "129.00", 2, "60.50", 1, 5, 1, 1, 1, 1, 1, 1),
        (2, "erp", 2, "0.00", 0, "0.00", 1, 3, 2, 2, 3, 1, 1, 2),
        (3, "history", 1, "1061.72", 12, "340.50", 1, 3, 1, 1, 4, 2, 1, 1),
        (4, "history", 2, "1075.00", 0, "0.00", 1, 0, 3, 4, 4, 2, 2, 2),
        (5, "history", 5, "0.00", 4, "7.25", 1, -3, 3, 4, 4, 2, 2, 2),
        (6, "history", 7, "86.00", 12, "340.50", 1, 3, 1, 1, 4, 2, 1, 1),
        (7, "supplement", 1, "10.00", 1, None, 2, None, 1, 2, 1, 1, 1, 50),
        (8, "supplement", 4, "40.00", 1, "1.00", 1, 1, 1, 2, 1, 1, 1, 99),
    ]


def test_rejected_records_are_quarantined_with_reason_and_raw_values(port_mart):
    assert collect_sorted_rows(
        port_mart["quarantine"], "source", "source_id", "reason"
    ) == [
        ("erp", 5, "no_arrival,unknown_skipper"),
        ("history", 3, "bad_arrival"),
        ("history", 6, "bad_age"),
        ("supplement", 2, "null_key"),
        ("supplement", 3, "too_wide"),
        ("supplement_member", 1, "duplicate_key"),
        ("supplement_member", 2, "too_wide"),
        ("supplement_member", 4, "duplicate_key"),
        ("supplement_member", 5, "null_key"),
        ("supplement_member", 6, "unknown_table"),
    ]
    rejected_row = port_mart["quarantine"].filter("reason = 'bad_age'").first()
    assert {
        "linha": 6,
        "ficheiro": rejected_row.source_file,
        **json.loads(rejected_row.record),
    } == TABLES["historico"][5]


def test_refresh_reports_row_counts_and_orphaned_facts(port_mart):
    assert port_mart.row_counts() == {
        name: df.count() for name, df in port_mart.items()
    }
    assert port_mart.notes["supplement_members"] == {"loaded": 1, "rejected": 5}
    assert {
        name: n
        for name, n in port_mart.notes["supplement_facts"]["orphans"].items()
        if n
    } == {"barco": 1}


def test_preview_matches_published_mart(port, port_mart):
    preview = MartPreview(port)
    facts_df = preview.facts(dimensions=DIMENSIONS)
    assert collect_sorted_rows(facts_df) == collect_sorted_rows(
        port_mart[FACT.name], *facts_df.columns
    )
    for name, dimension_df in preview.dimensions().items():
        assert collect_sorted_rows(dimension_df.drop("source")) == collect_sorted_rows(
            port_mart[name]
        )


def test_legacy_rules_inflate_measures_duplicate_origins_and_reject_files(mart, port):
    legacy_snapshot = refresh_mart(mart, port, LEGACY_RULES)
    facts_df = legacy_snapshot[FACT.name].filter("source != 'supplement'")
    assert collect_sorted_rows(
        facts_df,
        "source",
        "source_id",
        "receitataxas",
        "teutotal",
        "localizacaoorigem_idorigem",
    ) == [
        ("erp", 1, "387.00", "121.00", 1),
        ("erp", 2, "0.00", "0.00", 2),
        ("history", 1, "1061.72", "340.50", 4),
        ("history", 2, "1075.00", "0.00", 5),
        ("history", 5, "0.00", "7.25", 5),
    ]
    assert collect_sorted_rows(
        legacy_snapshot.read(FILE_VALIDATION_RESULTS), "ficheiro", "published"
    ) == [("a.csv", True), ("b.csv", False)]


def test_failed_refresh_is_not_published_and_resumes_after_completed_sources(
    loaded_mart, port, port_mart
):
    def inject_failure(step):
        if step == "history_members":
            raise ConnectionError("lost the cluster")

    with pytest.raises(LoadFailed) as exc_info:
        refresh_mart(loaded_mart, port, on_step=inject_failure)
    assert loaded_mart.current().manifest == port_mart.manifest

    with pytest.raises(LoadFailed, match="was started with"):
        refresh_mart(loaded_mart, port, LEGACY_RULES, resume=exc_info.value.run_id)

    steps = []
    resumed = refresh_mart(
        loaded_mart, port, resume=exc_info.value.run_id, on_step=steps.append
    )
    assert steps == [
        "history_members",
        "history_facts",
        "supplement_members",
        "supplement_facts",
    ]
    assert collect_star_tables(resumed) == collect_star_tables(port_mart)
    assert resumed.row_counts() == port_mart.row_counts()


def test_rejected_file_adds_no_dimension_or_fact_rows(spark, loaded_mart, port_mart):
    feed_rows = [
        make_feed_row(11, "wide.csv", nomebarco="Sound but refused"),
        make_feed_row(12, "wide.csv", nomebarco="x" * 21),
        make_feed_row(13, "fine.csv", nomebarco="x" * 20),
        make_feed_row(14, "fine.csv", nomebarco="x" * 99, pais_destino=None),
    ]
    snapshot = ingest_history(
        loaded_mart, create_df(spark, FEED, feed_rows), whole_files=True
    )
    assert collect_sorted_rows(
        snapshot["barco"].filter("idbarco > 50"), "idbarco", "nomebarco"
    ) == [(51, "x" * 20)]
    assert collect_sorted_rows(
        snapshot[FACT.name].filter("load_number = 2"), FACT.key, "source_id"
    ) == [(9, 13)]
    assert collect_sorted_rows(
        snapshot["quarantine"].filter("load_number = 2"), "source_id", "reason"
    ) == [(12, "too_wide")]
    assert (
        snapshot.row_counts()["empresabarco"] == port_mart.row_counts()["empresabarco"]
    )


def test_strict_load_publishes_only_when_validation_passes(spark, loaded_mart, port):
    failed_load = build_erp_mart_strictly(loaded_mart, port)
    assert collect_sorted_rows(failed_load.problems) == [
        (5, "no_arrival"),
        (5, "unknown_skipper"),
    ]
    assert not failed_load.published and loaded_mart.current().version == 1

    successful_load = build_erp_mart_strictly(
        loaded_mart, with_voyages(port, spark, TABLES["viagem"][:4])
    )
    assert successful_load.published and successful_load.problems.isEmpty()
    assert loaded_mart.current().row_counts()[FACT.name] == 2


def test_incremental_append_reuses_existing_date_and_type_keys(
    spark, loaded_mart, port
):
    new_voyages = [
        (20, "concluida", "mista", "2024-08-01", "2024-08-02", 1, 1, 1, 10),
        (21, "concluida", None, "2020-01-01", "2020-01-09", 1, 1, 1, 10),
    ]
    with loading(loaded_mart, "ERP append") as load:
        load_erp(load, with_voyages(port, spark, new_voyages), reload=False)
    facts_df = MartStar(loaded_mart.current()).facts(
        "source_id", "idtempo", "datacompleta", "idtipoviagem"
    )
    assert collect_sorted_rows(facts_df.filter("source_id >= 20")) == [
        (20, 3, "2024-08-02", 3),
        (21, 4, "2020-01-09", 5),
    ]
    assert collect_sorted_rows(loaded_mart.current()[FACT.name], FACT.key) == [
        (n,) for n in range(1, 11)
    ]


def test_staging_warns_when_there_are_no_dates_or_facts(spark, port, caplog):
    with Scratch(spark) as staging:
        assert len(stage_erp(Erp(with_voyages(port, spark, [])), staging)) == 7
    assert (
        "stg_tempo is empty" in caplog.text
        and "stg_fact_viagens is empty" in caplog.text
    )


def test_fact_layout_allows_file_skipping_by_date_or_ship(spark, mart):
    column_overrides = {
        "tempo_idtempo": "pmod(hash(id), 160)",
        "barco_idbarco": "id div 50",
        "source_id": "id",
    }
    select_exprs = (
        f"{column_overrides.get(column, 1)} AS {column}"
        for column in (*MEASURES, *FOREIGN_KEYS, *LINEAGE)
    )
    with settings(
        spark,
        {
            **MULTI_PARTITION_CONF,
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.files.minPartitionNum": "50",
        },
    ):
        with loading(mart, "fact load") as load:
            load.load_facts(
                spark.range(50_000).selectExpr(*select_exprs), in_source_order=False
            )
    facts_by_file = mart.current()[FACT.name].groupBy("_metadata.file_name")
    in_range_exprs = (
        f"int({value} BETWEEN min({key}) AND max({key}))"
        for key, value in zip(column_overrides, (70, 500))
    )
    for scan_flags in zip(
        *facts_by_file.agg(*exprs(*in_range_exprs)).drop("file_name").collect()
    ):
        assert len(scan_flags) == 50 and 0 < sum(scan_flags) <= 12


def test_compaction_preserves_data(loaded_mart, port_mart):
    compacted = compact_mart(loaded_mart)
    assert collect_star_tables(compacted) == collect_star_tables(port_mart)
    assert {
        len(stored_table.folders) for stored_table in compacted.manifest.tables.values()
    } == {1}
    report = compacted.notes["compacted"][FACT.name]
    assert report == {
        "rows_before": 8,
        "rows_after": 8,
        "files_before": 3,
        "files_after": 1,
    }


def test_compaction_is_not_published_if_data_changes(loaded_mart, monkeypatch):
    monkeypatch.setattr(
        "voyagemart.jobs.maintenance._arranged", lambda table, df, *order: df.fillna(0)
    )
    with pytest.raises(LoadFailed, match="compaction changed"):
        compact_mart(loaded_mart)
    assert loaded_mart.current().version == 1


@pytest.mark.parametrize(
    ("stored", "changed"),
    [
        (("1", "int(NULL)"), ("NULL", "1")),
        (("''", "'a'"), ("NULL", "'a'")),
        (("'ab'", "'c'"), ("'a'", "'bc'")),
        (("array(1, NULL)", "map(1, 2)"), ("array(NULL, 1)", "map(1, 2)")),
    ],
)
def test_compaction_detects_shifted_nulls_and_string_boundaries(
    spark, mart, monkeypatch, stored, changed
):
    before_df, after_df = (
        spark.range(1, numPartitions=1).selectExpr(*row).toDF("a", "b")
        for row in (stored, changed)
    )
    with loading(mart, "append") as load:
        load.draft.append(Table.like("pairs", before_df), before_df)
    monkeypatch.setattr(
        "voyagemart.jobs.maintenance._arranged", lambda table, df, *order: after_df
    )
    with pytest.raises(LoadFailed, match="compaction changed pairs"):
        compact_mart(mart)


def test_compacted_facts_are_sorted_by_date_and_ship_across_files(spark, data_dir, sql):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "200"}):
        facts = sorted(
            mart_compaction(spark, data_dir).collect(),
            key=lambda row: (row.file_number, row.file_row),
        )
    assert [(row.file_number - 1, row.file_row - 1) for row in facts] == [
        divmod(index, 200) for index in range(len(facts))
    ]
    assert facts == sorted(
        facts, key=lambda row: (row.tempo_idtempo, row.barco_idbarco)
    )
    expected = sql.sql(FULL_REFRESH)
    assert to_multiset(
        [row[name] for name in expected.columns] for row in facts
    ) == to_multiset(expected.fetchall())


def test_incremental_compaction_caps_folder_count_and_skips_large_folder(spark, mart):
    table = Table("numbers", {"id": "bigint"}, key="id")
    with loading(mart, "appends") as load:
        load.draft.append(table, spark.range(-50_000, 0))
        [large_folder] = load.draft.stored(table).folders
        for number in range(12):
            load.draft.append(table, spark.range(number, number + 1, numPartitions=1))
            compact_recent_folders(load, max_folders=4)
            assert (
                len(folders := load.draft.stored(table).folders) <= 4
                and folders[0] == large_folder
            )
    assert collect_sorted_rows(mart.current().read(table)) == [
        (number,) for number in range(-50_000, 12)
    ]


def test_merge_inserts_updates_deletes_and_is_idempotent(
    spark, loaded_mart, port, port_mart
):
    first_voyage, second_voyage = TABLES["viagem"][:2]
    updated_inputs = with_voyages(
        port,
        spark,
        [first_voyage, (2, "cancelada", *second_voyage[2:]), (20, *second_voyage[1:])],
    )
    updated_inputs[FEES.name] = create_df(spark, FEES, [(1, "200.00"), (20, "10.00")])
    merged = merge_erp(loaded_mart, updated_inputs)
    changes = collect_sorted_rows(
        merged.read(CHANGES),
        "source_id",
        "action",
        "previous_idviagens",
        "revenue_change",
    )
    assert changes == [
        (1, "updated", 1, "43.00"),
        (2, "withdrawn", 2, "0.00"),
        (20, "inserted", None, "8.60"),
    ]
    facts_df = merged[FACT.name]
    non_erp_filter = "source != 'erp'"
    assert collect_sorted_rows(
        facts_df.filter("source = 'erp'"), FACT.key, "receitataxas"
    ) == [(1, "172.00"), (9, "8.60")]
    assert collect_sorted_rows(facts_df.filter(non_erp_filter)) == collect_sorted_rows(
        port_mart[FACT.name].filter(non_erp_filter)
    )

    remerged = merge_erp(loaded_mart, updated_inputs)
    assert collect_star_tables(remerged) == collect_star_tables(merged)
    assert remerged.notes["changes"]["unchanged"] == {
        "facts": 2,
        "revenue_change": "0.00",
    }

    assert append_erp(loaded_mart, updated_inputs).row_counts()[FACT.name] == 10
    assert collect_star_tables(
        merge_erp(loaded_mart, updated_inputs)
    ) == collect_star_tables(merged)


def test_refresh_fails_fast_on_missing_required_inputs(spark, mart, port_dir, tmp_path):
    def make_inputs_without(*names):
        return InputFolder(
            spark, port_dir, {name: str(tmp_path / name) for name in names}
        )

    inputs_without_supplement = make_inputs_without(
        "suplemento_membros", "suplemento_viagens"
    )
    with pytest.raises(
        LoadFailed, match="do not exist: suplemento_membros, suplemento_viagens"
    ):
        refresh_mart(mart, inputs_without_supplement)
    for names in (["historico", "taxas"], ["suplemento_viagens"]):
        with pytest.raises(LoadFailed, match=f"do not exist: {', '.join(names)}"):
            refresh_mart(mart, make_inputs_without(*names), supplement_optional=True)
    assert not mart.files.exists(f"{mart.root}/runs")
    facts_df = refresh_mart(mart, inputs_without_supplement, supplement_optional=True)[
        FACT.name
    ]
    assert collect_sorted_rows(facts_df.groupBy("source").count()) == [
        ("erp", 2),
        ("history", 4),
    ]
