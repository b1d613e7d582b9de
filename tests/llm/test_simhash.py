import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_passthrough_columns_unchanged,
    make_edge_case_documents,
    to_multiset,
    create_documents_df,
    get_executed_plan,
    generate_text,
    split_words,
)
from voyagemart.llm import golay
from voyagemart.llm.components import connected_components
from voyagemart.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_similarity_edges,
)
from voyagemart.runtime.scratch import materialize

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
            for start in starts
        ],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def compute_expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    distinct_fingerprints = {simhash for _, simhash in fingerprints}
    roots = find_component_roots(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )
    component_ids = {
        roots[simhash]: doc_id
        for doc_id, simhash in sorted(
            (row for row in fingerprints if row[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, simhash, component_ids.get(roots[simhash]))
        for doc_id, simhash in fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    def make_near_duplicate(doc_id):
        words = generate_text(doc_id % 5, 1500).split()
        words[doc_id * 7 % 1500] = f"Edit{doc_id}"
        return " ".join(words)

    short_text_rows = [
        (200, "Two Words", "aa", "web"),
        (201, "two\twords\n", "aa", "web"),
        (202, "É", "aa", "web"),
    ]
    return [
        *((doc_id, make_near_duplicate(doc_id), "aa", "web") for doc_id in range(60)),
        *short_text_rows,
        *make_edge_case_documents(),
    ]


def test_golay_code_is_perfect_and_yields_one_or_six_codewords():
    codewords = golay.find_nearby_codewords(
        np.random.default_rng(1).integers(0, 1 << 23, 5000), 23
    )
    assert {len(set(row)) for row in codewords.tolist()} == {1, 6}
    assert set(
        np.bincount(golay.find_nearby_codewords(np.arange(1 << 23), 0)[:, 0])
    ) == {2048}


@pytest.mark.parametrize("distance", [2, 4, 8])
def test_fingerprints_within_hamming_distance_share_a_blocking_key(distance):
    rng = random.Random(distance)
    for _ in range(1500):
        first = rng.getrandbits(64)
        second = first ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        keys, _ = golay.generate_blocking_keys(
            np.array([to_signed_int64(first), to_signed_int64(second)]), distance
        )
        assert len(set(keys)) < len(keys)


def test_groups_match_brute_force(spark, rows):
    docs = create_documents_df(spark, rows)
    actual = find_near_duplicate_groups(docs, carry=docs.columns).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint, row.component_id) for row in actual
    ) == to_multiset(compute_expected_groups(rows))
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 20
    )
    assert_passthrough_columns_unchanged(actual, "fingerprint")


def test_keeps_one_row_per_group_with_one_row_shuffle_and_one_key_shuffle(
    spark, rows, uncoalesced
):
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert get_executed_plan(deduplicated_df).count("Exchange") == 2
    actual = deduplicated_df.collect()
    assert to_multiset([row.doc_id] for row in actual) == to_multiset(
        {(component_id,) for _, _, component_id in compute_expected_groups(rows)}
    )
    assert_passthrough_columns_unchanged(actual)


def test_tiling_skewed_keys_preserves_connected_components(spark, uncoalesced):
    rng = random.Random(10)
    centres = [rng.getrandbits(64) for _ in range(2)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(2, 6)))
        for _ in range(300)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in noise_masks}
    fingerprints_df = spark.createDataFrame(
        [(simhash,) for simhash in fingerprints], "fingerprint bigint"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        edges = build_similarity_edges(
            fingerprints_df, SimHashSettings(bucket_rows=16), materialize
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), materialize
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )
