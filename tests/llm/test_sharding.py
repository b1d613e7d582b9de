import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_passthrough_columns_unchanged,
    make_edge_case_documents,
    to_multiset,
    create_documents_df,
)
from voyagemart.llm.sharding import assign_shards, write_shards


def assign_shards_brute_force(rows, num_shards):
    sizes = [(doc_id, len((text or "").encode()) + 16) for doc_id, text, *_ in rows]
    total_size = sum(size for _, size in sizes)
    offset = 0
    shard_row_counts = Counter()
    for doc_id, size in sorted(sizes, key=lambda row: (row[0] is not None, row[0])):
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield doc_id, size, shard, shard_row_counts[shard]
        offset += size
        shard_row_counts[shard] += 1


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (doc_id, "é" * rng.randrange(200), "aa", "web")
        for doc_id in rng.sample(range(5000), 2000)
    ]


def test_shards_are_contiguous_and_balanced_across_partitions(spark, rows, uncoalesced):
    assignments = assign_shards(
        create_documents_df(spark, rows), 13, carry=["doc_id"]
    ).collect()
    assert to_multiset(assignments) == to_multiset(assign_shards_brute_force(rows, 13))
    shard_sizes = [
        sum(row.size for row in assignments if row.shard == shard)
        for shard in range(13)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 13) <= max(row.size for row in assignments)
        for size in shard_sizes
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    assignments = assign_shards(
        create_documents_df(spark, make_edge_case_documents()), 40
    ).collect()
    actual = to_multiset(
        (row.doc_id, row.size, row.shard, row.slot) for row in assignments
    )
    assert actual == to_multiset(
        assign_shards_brute_force(make_edge_case_documents(), 40)
    )
    assert to_multiset(row[:4] for row in assignments) == to_multiset(
        make_edge_case_documents()
    )
    assert_passthrough_columns_unchanged(assignments, "size", "shard", "slot")


def test_shard_files_are_sorted_by_slot(spark, rows, tmp_path, uncoalesced):
    write_shards(
        assign_shards(create_documents_df(spark, rows), 3, carry=["doc_id", "text"]),
        str(tmp_path / "shards"),
    )
    tables = [
        pq.read_table(path)
        for path in (tmp_path / "shards").glob("shard=[012]/*.parquet")
    ]
    assert all(
        table["slot"].to_pylist() == sorted(table["slot"].to_pylist())
        for table in tables
    )
    written = to_multiset(
        (row["doc_id"], row["text"]) for table in tables for row in table.to_pylist()
    )
    assert written == to_multiset(row[:2] for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 4).count() == 0
