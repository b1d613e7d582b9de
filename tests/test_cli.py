"""End-to-end CLI tests, from refreshing the mart to running reports."""

import json

import pytest

from tests.support import collect_sorted_rows, settings
from voyagemart.cli import REPORTS, main
from voyagemart.plans.star import MartStar


def test_refresh_then_browse(spark, port_dir, tmp_path, capsys):
    mart_args = ["--mart", str(tmp_path / "mart")]
    output_path = str(tmp_path / "output")
    assert (
        main(["refresh", *mart_args, "--inputs", port_dir, "--eur-per-usd", "0.5"]) == 0
    )
    assert json.loads(capsys.readouterr().out)["rows"]["viagens"] == 8

    filter_args = ["--only", "descricaotipoviagem", "carga", "--only", "mes", "6", "7"]
    assert (
        main(
            [
                "browse",
                *mart_args,
                "--by",
                "pais",
                *filter_args,
                "--rollup",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    totals = collect_sorted_rows(
        spark.read.parquet(output_path), "depth", "pais", "receitataxas"
    )
    assert totals == [
        (0, None, "125.00"),
        (1, "Espanha", "75.00"),
        (1, "Holanda", "50.00"),
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_a_mart_with_orphans_and_null_measures(
    port_mart, name, capsys
):
    assert main(["report", name, "--mart", port_mart.store.root]) == 0
    header, *rows = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    expected_df = REPORTS[name](MartStar(port_mart))
    assert header.replace("|", " ").split() == expected_df.columns and len(rows) == min(
        expected_df.count(), 100
    )


def test_browse_and_report_log_excluded_facts(port_mart, caplog):
    mart_args = ["--mart", port_mart.store.root]
    assert (
        main(["browse", *mart_args, "--by", "pais"])
        == main(["browse", *mart_args])
        == 0
    )
    assert "left out" not in caplog.text
    assert (
        main(["browse", *mart_args, "--by", "nomebarco"])
        == main(["report", "fleet_activity", *mart_args])
        == 0
    )
    assert (
        caplog.text.count("1 facts with 40.00 euros lack a member and are left out")
        == 2
    )


def test_erp_extract_is_merged_or_appended(loaded_mart, port_dir, capsys):
    for options, expected_fact_count in (([], 8), (["--append"], 10)):
        assert (
            main(["erp", "--mart", loaded_mart.root, "--inputs", port_dir, *options])
            == 0
        )
        assert (
            json.loads(capsys.readouterr().out)["rows"]["viagens"]
            == expected_fact_count
        )


def test_rejects_command_counts_a_voyage_once_per_reason(spark, port_mart, tmp_path):
    output_path = str(tmp_path / "output")
    assert (
        main(["rejects", "--mart", port_mart.store.root, "--output", output_path]) == 0
    )
    erp_rejects_df = spark.read.parquet(output_path).filter("source = 'erp'")
    assert collect_sorted_rows(erp_rejects_df, "reason", "row_count", "first_id") == [
        ("no_arrival", 1, 5),
        ("unknown_skipper", 1, 5),
    ]


def test_failed_load_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        main(
            [
                "history",
                "--mart",
                str(tmp_path / "mart"),
                "--files",
                str(tmp_path / "absent"),
            ]
        )
        == 1
    )


def test_nonexistent_mart_path_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no mart has been published"):
        main(["export", "--mart", str(tmp_path / "typo")])
