"""Test dimension lookups, upserts and constraint checks on synthetic data."""

from tests.support import create_df, collect_sorted_rows
from voyagemart.jobs.dimensions import get_latest_ships
from voyagemart.operators import integrity
from voyagemart.operators.members import (
    assign_member_ids,
    last_id,
    resolve_member_id,
    lookup_natural_key,
)
from voyagemart.operators.upsert import (
    merge_totals,
    upsert_by_id,
    upsert_by_natural_key,
)
from voyagemart.schema import ORIGIN, SHIP, SKIPPER, VOYAGE_TYPE
from voyagemart.sources.inputs import SHIP_EXTRACTS


def test_natural_key_lookup_returns_max_id_without_join_fanout(spark):
    members_df = create_df(
        spark, VOYAGE_TYPE, [(1, "carga"), (5, "carga"), (2, "Carga")]
    )
    source_df = create_df(
        spark, "descricaotipoviagem string", [("carga",), ("carga",), ("carga ",)]
    )
    assert collect_sorted_rows(
        lookup_natural_key(source_df, members_df, VOYAGE_TYPE)
    ) == [("carga", 5, 2)] * 2 + [("carga ", None, 0)]


def test_surrogate_keys_are_assigned_in_first_seen_order(spark):
    source_df = create_df(
        spark,
        "name string, line bigint",
        [("z", 1), ("known", 2), ("a", 3), ("z", 4), ("", 5)],
    )
    members_df = create_df(
        spark, "name string, id bigint", [("known", 3), ("unused", 9), (None, 4)]
    )
    ids_df = assign_member_ids(source_df, members_df, ["name"], "id", "line", after=9)
    assert collect_sorted_rows(
        ids_df, "id", "name", "is_new", "first_seen", "occurrences"
    ) == [
        (3, "known", False, 2, 1),
        (10, "z", True, 1, 2),
        (11, "a", True, 3, 1),
        (12, "", True, 5, 1),
    ]


def test_surrogate_keys_never_start_below_one(spark):
    for members_df in (
        create_df(spark, VOYAGE_TYPE, [(-4, "a")]),
        VOYAGE_TYPE.empty(spark),
    ):
        assert last_id(members_df, VOYAGE_TYPE) == 0
        resolved_df = resolve_member_id(
            members_df, VOYAGE_TYPE, {"descricaotipoviagem": "b"}
        )
        assert collect_sorted_rows(resolved_df, "created", "member_id") == [(True, 1)]


def test_upsert_overwrites_with_nulls_preserves_sex_column_and_is_idempotent(spark):
    target_df = create_df(
        spark,
        SKIPPER,
        [
            (1, "Ana", 40, "F", "A"),
            (2, "Rui", 50, None, "B"),
            (3, "Eva", 30, "F", None),
        ],
    )
    source_df = create_df(
        spark,
        SKIPPER,
        [
            (1, "Ana", 41, "U", None),
            (2, "Rui", 50, "U", "B"),
            (4, None, None, "U", None),
        ],
    )
    merged_df = upsert_by_id(target_df, source_df, SKIPPER)
    assert collect_sorted_rows(merged_df) == [
        (1, "Ana", 41, "F", None, "updated", True),
        (2, "Rui", 50, None, "B", "updated", False),
        (3, "Eva", 30, "F", None, "kept", False),
        (4, None, None, "U", None, "inserted", False),
    ]
    assert (
        upsert_by_id(merged_df, source_df, SKIPPER)
        .filter("changed OR action = 'inserted'")
        .isEmpty()
    )


def test_natural_key_upsert_does_not_overwrite_members_on_source_id_collision(spark):
    target_df = create_df(spark, VOYAGE_TYPE, [(1, "mista"), (7, None), (8, None)])
    source_df = create_df(spark, VOYAGE_TYPE, [(1, None), (2, ""), (3, "carga")])
    assert collect_sorted_rows(
        upsert_by_natural_key(target_df, source_df, VOYAGE_TYPE, after=8).drop(
            "changed"
        )
    ) == [
        (1, "mista", "kept"),
        (7, None, "kept"),
        (8, None, "updated"),
        (9, "", "inserted"),
        (10, "carga", "inserted"),
    ]


def test_late_arriving_extract_does_not_override_newer_data(spark):
    extracts = [
        {
            "sequencia": 1,
            "dataextracao": "2024-02-01",
            "idbarco": 1,
            "nomebarco": "first of the day",
        },
        {"sequencia": 2, "dataextracao": "2024-02-01", "idbarco": 1},
        {
            "sequencia": 3,
            "dataextracao": "2024-01-01",
            "idbarco": 1,
            "nomebarco": "late",
        },
    ]
    latest_df = get_latest_ships(create_df(spark, SHIP_EXTRACTS, extracts))
    assert collect_sorted_rows(latest_df, "sequencia", "nomebarco", "tamanhobarco") == [
        (2, None, "0.00")
    ]


def test_merge_totals_sums_by_null_safe_key(spark):
    target_df = create_df(spark, "pais string, n bigint", [(None, 1), ("a", 2)])
    source_df = create_df(spark, "pais string, n bigint", [(None, 10), ("", 20)])
    totals_df = merge_totals(target_df, source_df, ["pais"])
    assert collect_sorted_rows(totals_df) == [
        (None, 11, "updated"),
        ("", 20, "inserted"),
        ("a", 2, "kept"),
    ]


def test_detects_primary_and_foreign_key_violations(spark):
    ids_df = integrity.collect_member_ids(
        {SHIP.name: create_df(spark, "idbarco bigint", [(1,), (1,), (2,), (None,)])},
        [SHIP],
    )
    violations_df = integrity.find_primary_key_violations(ids_df)
    assert collect_sorted_rows(violations_df) == [
        ("barco", None, "null_key", 1),
        ("barco", 1, "duplicate_key", 2),
    ]
    facts_df = create_df(
        spark,
        "barco_idbarco bigint, eur decimal(12,2)",
        [(1, 1), (None, 2), (-1, 4), (-1, None), (9, 8)],
    )
    assert collect_sorted_rows(
        integrity.build_foreign_key_report(facts_df, ids_df, [SHIP], "eur")
    ) == [("barco", 1, 3, 2, "12.00")]


def test_column_limit_report_counts_code_points_and_includes_all_null_columns(spark):
    origins_df = create_df(
        spark, ORIGIN, [(1, None, "🚢" * 16), (2, None, "x" * 16 + " ")]
    )
    report_df = integrity.build_column_limit_report({ORIGIN.name: origins_df}, [ORIGIN])
    assert collect_sorted_rows(report_df) == [
        ("nomeporto", 0, 0, None),
        ("pais", 2, 1, 17),
    ]
