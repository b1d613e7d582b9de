"""Test the cube, dashboards and storage estimate on the mart published from the small port dataset."""

from collections import ChainMap
from datetime import date

import pytest

from tests.small_port import make_feed_row
from tests.support import create_df, collect_sorted_rows
from voyagemart.jobs.cube import MEMBER_TOTALS, process_cube
from voyagemart.jobs.dashboards import (
    DATASETS,
    EXCLUDED_FACTS,
    RECONCILIATION,
    build_dataset_catalogue,
    refresh_dashboards,
)
from voyagemart.jobs.history import ingest_history
from voyagemart.jobs.load import LoadFailed
from voyagemart.plans import cube
from voyagemart.plans.erp import Erp
from voyagemart.plans.star import MartStar
from voyagemart.reports.storage import PAGE_BYTES, estimate_physical_size
from voyagemart.schema import FACT
from voyagemart.sources.inputs import FEED
from voyagemart.sources.store import TableStore

REVENUE_AND_ROWS = ["receitataxas", cube.FACT_ROWS]


@pytest.fixture
def summaries(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "summaries"))


def test_grand_totals_include_orphans_and_count_voyages_and_rows_separately(port_mart):
    assert collect_sorted_rows(cube.browse(MartStar(port_mart))) == [
        ("2401.72", 32, "749.75", 9, 12, 8)
    ]


def test_live_erp_matches_mart_on_all_thirteen_attributes(port, port_mart):
    attributes = [name for names in cube.ATTRIBUTES.values() for name in names]
    mart_star = MartStar(
        ChainMap({FACT.name: port_mart[FACT.name].filter("source = 'erp'")}, port_mart)
    )
    assert len(attributes) == 13
    assert collect_sorted_rows(
        cube.browse(Erp(port), attributes)
    ) == collect_sorted_rows(cube.browse(mart_star, attributes))


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"semestre": [2], "pais": ["Espanha", "d'Ivoire"]}, ("1075.00", 2)),
        ({"datacompleta": [date(2024, 7, 1)]}, ("0.00", 1)),
        ({"tipobarco": [None]}, ("10.00", 1)),
        ({"pais": []}, ("0.00", 0)),
    ],
)
def test_browse_applies_slice_filters(port_mart, filters, expected):
    assert collect_sorted_rows(
        cube.browse(MartStar(port_mart), [], REVENUE_AND_ROWS, filters)
    ) == [expected]


def test_subtotals_distinguish_grand_total_from_null_member(port_mart):
    subtotals_df = cube.compute_subtotals(
        MartStar(port_mart),
        ["tipobarco"],
        [cube.FACT_ROWS],
        groupings=[["tipobarco"], []],
    )
    assert collect_sorted_rows(subtotals_df.filter("tipobarco IS NULL")) == [
        (None, False, 1),
        (None, True, 7),
    ]


def test_raises_on_unknown_attribute(port_mart):
    with pytest.raises(ValueError, match="unknown attribute 'country'"):
        cube.browse(MartStar(port_mart), ["country"])


def test_totals_per_attribute_match_non_orphan_facts(port_mart, summaries):
    processed_cube = process_cube(port_mart, summaries)
    totals = collect_sorted_rows(
        processed_cube[MEMBER_TOTALS].groupBy("attribute").sum(*REVENUE_AND_ROWS)
    )
    assert [row[1:] for row in totals] == [("2361.72", 7)] * 13
    assert [
        processed_cube.notes["left_out"][measure] for measure in REVENUE_AND_ROWS
    ] == ["40.00", 1]


def test_cube_processing_fails_on_duplicate_dimension_key(port_mart, summaries):
    mart_with_duplicate = ChainMap(
        {"barco": port_mart["barco"].union(port_mart["barco"].filter("idbarco = 2"))},
        port_mart,
    )
    with pytest.raises(LoadFailed, match="duplicate_key 2 in the dimension barco"):
        process_cube(mart_with_duplicate, summaries)
    assert summaries.current().version == 0


def test_dashboards_are_consistent_and_refresh_once_per_mart_version(
    port_mart, summaries
):
    refresh_dashboards(port_mart, summaries)
    dashboards = refresh_dashboards(port_mart, summaries)
    catalogue = collect_sorted_rows(
        build_dataset_catalogue(dashboards),
        "dataset",
        "mart_version",
        "voyages",
        "revenue",
    )
    assert dashboards.version == 1
    totals = {name: tuple(metrics) for name, *metrics in catalogue}
    assert (totals.pop(EXCLUDED_FACTS), totals.pop(RECONCILIATION)) == (
        (1, 1, "40.00"),
        (1, 8, "2401.72"),
    )
    assert list(totals) == sorted(DATASETS)
    assert set(totals.values()) == {
        (1, 7, "2361.72"),
        (1, 7, None),
        (1, None, "2361.72"),
    }


def test_included_and_excluded_facts_reconcile_with_mart_totals(
    port_mart, summaries, caplog
):
    dashboards = refresh_dashboards(port_mart, summaries)
    scope_totals_df = (
        dashboards[RECONCILIATION]
        .groupBy("scope")
        .sum(*cube.CUBE_MEASURES)
        .drop("scope")
    )
    assert (
        collect_sorted_rows(scope_totals_df)
        == collect_sorted_rows(cube.browse(MartStar(port_mart))) * 7
    )
    excluded_df = dashboards[RECONCILIATION].filter("NOT shown AND fact_rows > 0")
    assert collect_sorted_rows(excluded_df, "scope", "receitataxas") == [
        ("all", "40.00"),
        ("barco", "40.00"),
    ]
    assert collect_sorted_rows(
        dashboards[EXCLUDED_FACTS], "barco_idbarco", "missing_members"
    ) == [(99, ["barco"])]
    assert "1 facts with 40.00 euros lack a member" in caplog.text


def test_storage_estimate_uses_measured_file_sizes(port_mart):
    estimate_df = estimate_physical_size(port_mart).filter(
        "table_name = 'viagens' AND years_ahead IN (0, 5)"
    )
    measured_bytes = port_mart.stored_bytes(FACT)
    single_page_sizes = [
        (f"warehouse_{structure}", PAGE_BYTES)
        for structure in ("date_index", "ship_index", "table")
    ]
    assert collect_sorted_rows(estimate_df, "row_count", "structure", "disk_bytes") == [
        (8 * years, *size)
        for years in (1, 6)
        for size in (("parquet", measured_bytes * years), *single_page_sizes)
    ]


def test_storage_estimate_is_robust_to_an_outlier_year(spark, mart):
    feed_rows = [
        make_feed_row(n, datachegada=f"1/1/{2020 + n % 2}" if n else "1/1/0202")
        for n in range(200)
    ]
    estimate_df = estimate_physical_size(
        ingest_history(mart, create_df(spark, FEED, feed_rows))
    )
    assert set(
        collect_sorted_rows(
            estimate_df.filter("table_name = 'viagens' AND years_ahead = 5"),
            "row_count",
        )
    ) == {(700,)}
