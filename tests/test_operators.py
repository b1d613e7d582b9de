"""Tests for the distributed operators against brute-force results, on random skewed data in multiple partitions."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MULTI_PARTITION_CONF,
    to_multiset,
    create_df,
    collect_sorted_rows,
    settings,
)
from voyagemart.operators.distinct import count_distinct_ids
from voyagemart.operators.intervals import (
    aggregate_active_intervals_by_day,
    count_overlaps,
)
from voyagemart.operators.joins import null_safe_join, salted_join
from voyagemart.operators.ordering import (
    with_row_number,
    with_group_row_number,
    with_running_total,
)
from voyagemart.operators.paths import compute_shortest_paths
from voyagemart.operators.quantiles import build_histogram, compute_percentiles
from voyagemart.reports.duplicates import resolve_skipper_identities
from voyagemart.runtime.scratch import checkpoint, materialize
from voyagemart.schema import SKIPPER


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        yield


@pytest.fixture
def rng():
    return random.Random(7)


def random_skewed_key(rng):
    return rng.choice([1, 1, 1, 1, 2, 3, 4, None])


def random_interval(rng, shortest):
    # Use dates around the Unix epoch, where day offsets change sign.
    start = date(1969, 9, 1) + timedelta(rng.randrange(260))
    return start, start + timedelta(rng.choice([shortest, 1, 2, 5, 30, 64, 200]))


@pytest.mark.parametrize("keep", [checkpoint, materialize])
@pytest.mark.parametrize("count", [0, 1, 500])
def test_row_numbers_are_contiguous_regardless_of_value_distribution(
    spark, rng, count, keep
):
    values = list(
        {
            rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 63))
            for _ in range(count)
        }
    )
    numbered_df = with_row_number(
        create_df(spark, "value bigint", zip(values)),
        ["value"],
        "id",
        after=2**40,
        keep=keep,
    )
    assert collect_sorted_rows(numbered_df, "id", "value") == list(
        enumerate(sorted(values), 2**40 + 1)
    )


def test_running_total_handles_descending_order_with_ties(spark, rng):
    rows = sorted(
        ((rng.randrange(-5, 20), key) for key in range(300)),
        key=lambda row: (-row[0], row[1]),
    )
    result = with_running_total(
        create_df(spark, "value decimal(28,2), key bigint", rows),
        [F.desc("value"), "key"],
        "value",
    )
    totals = list(accumulate(value for value, _ in rows))
    assert to_multiset(result.collect()) == to_multiset(
        (*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(rows)
    )


def test_group_row_number_and_lag_span_range_partitions_for_hot_key(spark, rng):
    rows = [
        (random_skewed_key(rng), step, rng.choice(["a", "b", None]))
        for step in range(400)
    ]
    row_counts = Counter()
    previous_notes = {}
    expected = []
    for key, step, note in rows:
        row_counts[key] += 1
        expected.append((key, step, note, row_counts[key], previous_notes.get(key)))
        previous_notes[key] = note
    result = with_group_row_number(
        create_df(spark, "key bigint, step int, note string", rows),
        "key",
        ["step"],
        "n",
        ["note"],
    )
    assert to_multiset(result.collect()) == to_multiset(expected)


def test_null_safe_join_matches_null_to_null_but_not_empty_string(spark):
    df = create_df(spark, "name string", [(None,), ("",), ("a",)])
    lookup_df = create_df(spark, "name string, id int", [(None, 1), ("a", 2)])
    assert collect_sorted_rows(null_safe_join(df, lookup_df, ["name"])) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


def test_salted_join_distributes_hot_key_and_preserves_matching_rows(spark, rng):
    rows = [
        (rng.choice([7, 7, None, rng.randrange(3000)]), n % 1500) for n in range(4000)
    ]
    lookup_df = create_df(
        spark, "key bigint, label int", [(key, -key) for key in range(2000)]
    )
    joined_df = salted_join(
        create_df(spark, "key bigint, n int", rows), lookup_df, "key"
    )
    actual = joined_df.selectExpr("*", "spark_partition_id()").collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (key, n, -key) for key, n in rows if key is not None and key < 2000
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 4


def test_distinct_count_is_exact_at_bitmap_word_boundaries_and_bigint_limits(
    spark, rng
):
    ids = [None, -(2**63), 2**63 - 1, *range(-130, 130)]
    rows = [(random_skewed_key(rng), rng.choice(ids)) for _ in range(1500)] + [
        (7, 63),
        (7, -1),
        (7, 31),
        (8, None),
    ]
    result = count_distinct_ids(
        create_df(spark, "key bigint, id bigint", rows),
        "key",
        "id",
        "ids",
        total="count(*)",
    )
    assert to_multiset(result.collect()) == to_multiset(
        (key, len({value for row_key, value in rows if row_key == key} - {None}), total)
        for key, total in Counter(key for key, _ in rows).items()
    )


def test_percentiles_use_nearest_rank(spark, rng):
    rows = [
        (random_skewed_key(rng), rng.choice([None, *range(-3, 30)])) for _ in range(300)
    ] + [(9, n) for n in range(10)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    percentiles = {"low": 25, "middle": 50, "high": 90}
    histogram_df = build_histogram(
        create_df(spark, "key bigint, value int", rows), ["key"], "value"
    )
    assert to_multiset(
        compute_percentiles(histogram_df, ["key"], "value", percentiles).collect()
    ) == to_multiset(
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    )


def test_overlap_counts_match_pairwise_comparison(spark, rng):
    rows = [
        (random_skewed_key(rng), *random_interval(rng, shortest=1)) for _ in range(400)
    ]
    rows += rows[:20] + [
        (8, date(2020, 1, 1), date(2020, 1, 5)),
        (8, date(2020, 1, 5), date(2020, 1, 9)),
    ]
    overlap_counts = {
        row: sum(
            key == row[0] and start < row[2] and row[1] < end
            for key, start, end in rows
        )
        for row in rows
    }
    result = count_overlaps(
        create_df(spark, "key bigint, since date, till date", rows),
        ["key"],
        "since",
        "till",
        "n",
    )
    assert to_multiset(result.collect()) == to_multiset(
        (*row, count - 1) for row, count in overlap_counts.items() if count > 1
    )


def test_daily_interval_aggregates_match_day_by_day_expansion(spark, rng):
    rows = [
        (
            rng.choice([1, 1, *range(30)]),
            *random_interval(rng, rng.choice([0, -3])),
            rng.randrange(5),
        )
        for _ in range(120)
    ]
    rows += rows[:10] + [
        (1, date(1, 1, 1), date(1, 1, 2), 1),
        (1, date(9999, 12, 30), date(9999, 12, 31), 1),
    ]
    active_by_day = defaultdict(list)
    for owner, start, end, cargo in rows:
        for offset in range((end - start).days + 1):
            active_by_day[start + timedelta(offset)].append((owner, end, cargo))
    intervals_df = create_df(
        spark, "owner bigint, since date, till date, cargo int", rows
    )
    assert to_multiset(
        aggregate_active_intervals_by_day(
            intervals_df, "since", "till", "owner", "cargo"
        ).collect()
    ) == to_multiset(
        (day, len(owners), len(set(owners)), sum(cargo_values), end_dates.count(day))
        for day, (owners, end_dates, cargo_values) in (
            (day, zip(*active)) for day, active in active_by_day.items()
        )
    )


def test_shortest_paths_minimize_hops_and_distance_independently(spark):
    chain = [(node + 1, node, 1) for node in range(9)]
    direct_edge = (9, 0, 100)
    zero_weight_cycle = [(3, 20, 0), (20, 3, 0)]
    unreachable_edge = (30, 31, 1)
    edge_from_target = (0, 5, 0)
    rows = [*chain, direct_edge, *zero_weight_cycle, unreachable_edge, edge_from_target]
    edges_df = create_df(spark, "source bigint, target bigint, length int", rows)
    result = compute_shortest_paths(
        create_df(spark, "node bigint", [(0,), (40,)]), edges_df
    )
    assert collect_sorted_rows(result) == [
        *((node, node, node) for node in range(9)),
        (9, 1, 9),
        (20, 4, 3),
        (40, 0, 0),
    ]


def test_skipper_identities_equal_transitive_closure_of_pairwise_matches(spark, rng):
    names = ["Rui", " rui ", "RUI", "Rúi", "", " ", None]
    ages = [None, 2**31 - 1, *range(30, 60)]
    rows = [
        (n, rng.choice(names), rng.choice(ages), "U", rng.choice(["A", "B", None]))
        for n in range(150)
    ]

    def is_match(left, right):
        left_name, right_name = (
            (row[1] or "").strip().lower() for row in (left, right)
        )
        if not left_name or left_name != right_name or None in (left[2], right[2]):
            return False
        return left[2] == right[2] or (
            abs(left[2] - right[2]) == 1 and left[4] is not None and left[4] == right[4]
        )

    components = {row[0]: {row[0]} for row in rows}
    for left in rows:
        for right in rows:
            if is_match(left, right):
                merged = components[left[0]] | components[right[0]]
                components.update(dict.fromkeys(merged, merged))
    result = resolve_skipper_identities(create_df(spark, SKIPPER, rows))
    assert collect_sorted_rows(result) == [
        (skipper_id, min(component), len(component))
        for skipper_id, component in components.items()
    ]
