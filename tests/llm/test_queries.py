"""Validate queries on the sample tables against brute-force results, reference SQL and held-out labels."""

import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.support import to_multiset, get_executed_plan
from tests.llm.test_bpe import encode_with_tiktoken
from tests.llm.test_quality import compute_base_statistics
from tests.llm.test_sharding import assign_shards_brute_force as expected_shards
from tests.llm.test_simhash import UINT64_MASK, compute_expected_groups
from voyagemart.llm import queries


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def is_held_out(key):
    return zlib.crc32(str(key).encode()) % 5 == 0


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


def test_repartitions_single_small_file_but_not_multiple_files(
    spark, data_dir, texts, tmp_path
):
    docs = queries.read_documents(spark, data_dir)
    assert docs.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert to_multiset(docs.select("doc_id", "text").collect()) == to_multiset(
        texts.items()
    )
    docs.repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    assert "Exchange" not in get_executed_plan(
        queries.read_documents(spark, str(tmp_path))
    )


def test_mixture_resamples_whole_documents(spark, data_dir, texts):
    mixed = queries.source_mixture(spark, data_dir).collect()
    assert all(row.text == texts[row.doc_id] for row in mixed)
    assert len(mixed) == pytest.approx(len(texts), rel=0.3)


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, larger_data_dir
):
    labels = read_column_by_id(larger_data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, larger_data_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_shards_match_brute_force(spark, data_dir, texts):
    expected = (
        (doc_id, size, zlib.crc32(texts[doc_id].encode()), "bytes", shard, slot, None)
        for doc_id, size, shard, slot in expected_shards(texts.items(), 40)
    )
    assert to_multiset(
        queries.balanced_shards(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_every_page_gets_a_verdict(spark, data_dir):
    rows = queries.url_verdicts(spark, data_dir).collect()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_id(data_dir, "pages", "url")
    )
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )


def test_language_accuracy_on_held_out_documents(spark, larger_data_dir):
    languages = read_column_by_id(larger_data_dir, "documents", "lang")
    rows = (
        queries.document_languages(spark, larger_data_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in rows} == set(filter(is_held_out, languages))
    assert sum(
        row.lang_pred == languages[row.doc_id] and not row.rejected for row in rows
    ) >= 0.99 * len(rows)


def test_nearest_embeddings_match_reference_sql(spark, data_dir, sql):
    with sql.cursor() as cursor:
        cursor.execute(
            f"CREATE TEMP VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = cursor.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert to_multiset(
        queries.nearest_embeddings(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_token_digests_match_tiktoken(spark, data_dir, texts):
    expected_token_ids = encode_with_tiktoken(
        queries.load_multilingual_tokenizer(spark), texts.values()
    )
    expected = (
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(texts.items(), expected_token_ids)
    )
    assert to_multiset(
        queries.token_round_trip(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_quality_verdicts_agree_with_unseen_labels(spark, larger_data_dir):
    texts = read_column_by_id(larger_data_dir, "documents", "text")
    labels = read_column_by_id(larger_data_dir, "labels", "quality")
    rows = queries.quality_verdicts(spark, larger_data_dir).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (doc_id, *compute_base_statistics(text)) for doc_id, text in texts.items()
    )
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_detects_license_notices(spark, larger_data_dir):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    texts = read_column_by_id(larger_data_dir, "documents", "text")
    expected = {
        (doc_id, license_id)
        for doc_id, text in texts.items()
        for notice, license_id in license_by_notice.items()
        if notice in text
    }
    rows = queries.license_matches(spark, larger_data_dir).collect()
    actual = {(row.doc_id, row.license) for row in rows if row.license}
    assert {row.doc_id for row in rows} == set(texts)
    assert expected <= actual and len(actual) <= 1.03 * len(expected)


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    expected = (
        (doc_id, f"{simhash & UINT64_MASK:016x}", component_id)
        for doc_id, simhash, component_id in compute_expected_groups(texts.items())
    )
    assert to_multiset(
        queries.near_duplicate_components(spark, data_dir).collect()
    ) == to_multiset(expected)
