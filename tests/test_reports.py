"""Tests that compare reports with hand-calculated results. All names and figures are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.small_port import TABLES, make_feed_row
from tests.support import collect_sorted_rows, write_inputs
from voyagemart.plans.erp import Erp
from voyagemart.queries import dimensions, quality, reports
from voyagemart.reports import reconciliation


def make_voyage_row(voyage_id, arrival, duration_days, ship=1, origin=1):
    departure = date.fromisoformat(arrival) - timedelta(duration_days)
    return voyage_id, "concluida", "carga", departure, arrival, ship, 1, origin, 10


# Voyages 1 to 7 have fees, converted at 0.86 EUR per USD, and voyage 7 duplicates voyage 6. The others, from Holland,
# have no fees. Their duration quartiles are Q1 = 10 and Q3 = 12 days, so the outlier bounds are exactly 7 and 15 days.
_DURATIONS = (-1, 6, 7, 10, 11, 11, 11, 11, 11, 11, 11, 12, 12, 13, 15, 16)
_SHIPS = ("Aurora", "Brisa", "Cirro", "Brisa")
BUSY_PORT = {
    **{name: TABLES[name] for name in ("localizacao", "empresabarco", "condutor")},
    "barco": [
        (key, name, None, None, "Tug", 0, 1) for key, name in enumerate(_SHIPS, 1)
    ],
    "viagem": [
        make_voyage_row(1, "2021-03-10", 2),
        make_voyage_row(2, "2023-03-10", 2),
        *(make_voyage_row(key, "2024-03-10", 2, ship=7 - key) for key in (3, 4, 5)),
        *(make_voyage_row(key, "2024-09-10", 2) for key in (6, 7)),
        *(
            make_voyage_row(100 + i, f"2019-01-{i + 1:02}", days, origin=2)
            for i, days in enumerate(_DURATIONS)
        ),
    ],
    "taxas": [
        (1, "100"),
        (2, "200"),
        (3, "100"),
        (4, "100"),
        (5, "100"),
        (6, "50"),
        (7, "50"),
    ],
    "historico": [
        make_feed_row(line_no, datachegada=f"{day}/9/2024")
        for line_no, day in ((1, 9), (2, 10), (3, 12))
    ],
    "suplemento_membros": [
        {
            "instrucao": 1,
            "tabela": "tempo",
            "datacompleta": "2024-06-30",
            "ano": 2024,
            "semestre": 2,
            "mes": 6,
        },
        {"instrucao": 2, "tabela": "tempo", "idtempo": 9},
    ],
}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("busy-port"), BUSY_PORT)


def test_year_over_year_growth_requires_same_month_of_previous_year(spark, busy_dir):
    assert collect_sorted_rows(reports.revenue_year_over_year(spark, busy_dir)) == [
        ("Espanha", 2021, 3, "86.00", "86.00", None, None),
        ("Espanha", 2023, 3, "172.00", "172.00", None, None),
        ("Espanha", 2024, 3, "258.00", "258.00", "172.00", 0.5),
        ("Espanha", 2024, 9, "86.00", "344.00", None, None),
        ("Holanda", 2019, 1, "0.00", "0.00", None, None),
    ]


def test_top_ships_breaks_ties_by_lowest_id(spark, busy_dir):
    top_ships_df = reports.top_ships_per_company(spark, busy_dir).filter("ano = 2024")
    assert collect_sorted_rows(
        top_ships_df, "place", "idbarco", "revenue", "voyages"
    ) == [
        (1, 1, "86.00", 2),
        (2, 2, "86.00", 1),
        (3, 3, "86.00", 1),
    ]


def test_duration_outliers_exclude_boundary_values(spark, busy_dir):
    assert collect_sorted_rows(reports.trip_duration_outliers(spark, busy_dir)) == [
        (100, 2, -1, 10, 12, "negative"),
        (101, 2, 6, 10, 12, "short"),
        (115, 2, 16, 10, 12, "long"),
    ]


def test_detects_duplicate_voyages_and_natural_keys(spark, busy_dir):
    assert collect_sorted_rows(
        quality.cross_source_duplicate_voyages(spark, busy_dir)
    ) == [(1, 6, -1, 2), (2, 6, 0, 2)]
    assert collect_sorted_rows(quality.erp_duplicate_voyages(spark, busy_dir)) == [
        (7, 6, 2, "43.00")
    ]
    assert collect_sorted_rows(quality.shared_natural_keys(spark, busy_dir)) == [
        ("barco", 2, 4, 2)
    ]


def test_detects_calendar_fields_inconsistent_with_date(spark, busy_dir):
    assert collect_sorted_rows(quality.check_calendar_members(spark, busy_dir)) == [
        (1, "dia", None, None, 30),
        (1, "semestre", None, 2, 1),
        (2, "datacompleta", 9, None, None),
    ]


def test_dimension_key_state(spark, busy_dir):
    assert collect_sorted_rows(dimensions.dimension_key_state(spark, busy_dir)) == [
        ("barco", 4, 3, 4),
        ("condutor", 1, 1, 1),
        ("empresabarco", 1, 1, 1),
        ("localizacaoorigem", 2, 2, 2),
        ("tempo", 20, 20, 20),
        ("tipoviagem", 1, 1, 1),
    ]


def test_storage_projection_uses_integer_row_counts(spark, busy_dir):
    sizes = collect_sorted_rows(reports.storage_projection(spark, busy_dir))
    assert [row[2:] for row in sizes if row[0] == "viagens"] == [
        (rows, 84 * rows) for rows in (23, 26, 30, 34, 38, 42)
    ]
    assert [row[2:] for row in sizes if row[0] == "barco"] == [
        (4, 4 * (8 + 8 + 4 + 3) + 21)
    ] * 6


def test_reconciles_fees_and_containers_by_load_outcome(spark, port_dir):
    assert collect_sorted_rows(quality.fee_reconciliation(spark, port_dir)) == [
        ("loaded", 2, "150.00", "129.00"),
        ("no_voyage", 1, "5.00", None),
        ("other_destination", 1, "999.00", None),
    ]
    assert collect_sorted_rows(quality.container_reconciliation(spark, port_dir)) == [
        ("loaded", 3, 2, 1, "60.50", "20.00"),
        ("no_voyage", 1, 1, 0, "0.00", "0.00"),
    ]


def test_reconciliation_totals_avoid_64_bit_overflow(spark, port):
    row_count = 10_000_000
    max_amount = Decimal("9999999999.99")
    amount_exprs = (
        f"{max_amount}BD AS {column}" for column in ("valor", "pesocontentor")
    )
    large_df = spark.range(row_count).selectExpr(
        "bigint(NULL) AS viagem_idviagem", "1L AS idcontentor", *amount_exprs
    )
    erp = Erp({**port, "taxas": large_df, "contentores": large_df})
    assert reconciliation.reconcile_fees(erp).first().fee_usd == row_count * max_amount
    assert (
        reconciliation.reconcile_containers(erp).first().weight
        == row_count * max_amount
    )


def test_legacy_join_fanout_overstates_revenue_and_weight(spark, port_dir):
    overstated_row = (1, 2024, 2, 1, "129.00", "387.00", "60.50", "121.00")
    assert collect_sorted_rows(quality.fanout_overstatement(spark, port_dir)) == [
        overstated_row
    ]


def test_fallback_report_distinguishes_empty_from_malformed_values(spark, port_dir):
    assert collect_sorted_rows(quality.history_fallback_report(spark, port_dir)) == [
        ("a.csv", "datapartida", 3, 1, 0),
        ("a.csv", "numerocontentares", 3, 0, 1),
        ("a.csv", "peso", 3, 0, 1),
        ("a.csv", "taxa", 3, 0, 1),
        *(
            ("b.csv", field, 1, 0, 0)
            for field in ("datapartida", "numerocontentares", "peso", "taxa")
        ),
    ]


def test_cancelled_voyage_and_invalid_arrival_leave_members_without_facts(
    spark, port_dir
):
    assert collect_sorted_rows(quality.members_without_facts(spark, port_dir)) == [
        ("barco", 3, "history"),
        ("condutor", 3, "history"),
        ("localizacaoorigem", 3, "erp"),
        ("localizacaoorigem", 5, "history"),
    ]


def test_load_audit_accounts_for_every_voyage(spark, port_dir):
    members = {
        "tempo": 2,
        "localizacaoorigem": 3,
        "barco": 2,
        "condutor": 1,
        "empresabarco": 1,
        "tipoviagem": 3,
    }
    voyages = {
        "viagens": 2,
        "not_completed": 1,
        "other_destination": 1,
        "unknown_ship": 0,
        "quarantined": 1,
    }
    expected = sorted((*item, False) for item in (members | voyages).items())
    assert collect_sorted_rows(quality.load_audit(spark, port_dir)) == expected


def test_revenue_by_source(spark, port_dir):
    assert collect_sorted_rows(
        reports.consolidated_revenue_by_country(spark, port_dir)
    ) == [
        (True, "Espanha", "129.00", "2222.72", "0.00", "2351.72", 5),
        (True, "Holanda", "0.00", "0.00", "50.00", "50.00", 3),
    ]
