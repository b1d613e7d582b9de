import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_passthrough_columns_unchanged,
    make_edge_case_documents,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tests.llm.test_bpe import encode_with_tiktoken
from tests.llm.test_toxicity import LABELS_SCHEMA, generate_labelled_text
from voyagemart.llm.queries import load_multilingual_tokenizer
from voyagemart.runtime.scratch import materialize

CLEAN_DOC_IDS = {doc_id for doc_id in range(300) if doc_id % 5}
TOXIC_DOC_IDS = set(range(0, 300, 5))
ROWS = [
    *(
        (
            doc_id,
            generate_labelled_text(doc_id),
            "aa",
            "web" if doc_id > 30 else "books",
        )
        for doc_id in range(300)
    ),
    (500, " | ".join(generate_text(500).split()), "aa", "web"),
    (501, generate_labelled_text(1), "aa", "web"),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(250)], LABELS_SCHEMA
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def run_pipeline_stages(spark, rows, folder):
    docs = create_documents_df(spark, rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        results[name] = docs.collect()
    return results


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_pipeline_stages(spark, ROWS, folder)


def test_each_filter_removes_expected_documents(results):
    quality_ids, non_toxic_ids, deduplicated_ids = (
        {row.doc_id for row in rows} for rows in list(results.values())[:3]
    )
    assert quality_ids >= CLEAN_DOC_IDS | TOXIC_DOC_IDS | {
        501,
        9007,
        9008,
        9009,
    } and not quality_ids & {500, 9001, 9002, 9003}
    assert quality_ids - non_toxic_ids == TOXIC_DOC_IDS
    assert non_toxic_ids - deduplicated_ids == {501, 9008} and len(
        results["near_duplicates"]
    ) == len(deduplicated_ids)


def test_intermediate_stages_return_unmodified_input_rows(results):
    for rows in list(results.values())[:-1]:
        assert {row[:4] for row in rows} <= set(ROWS)
        assert_passthrough_columns_unchanged(rows)


def test_mixing_upsamples_small_source_and_every_copy_is_encoded(spark, results):
    deduplicated = results["near_duplicates"]
    mixed = results["mixing"]
    assert sum(row.source == "books" for row in mixed) > sum(
        row.source == "books" for row in deduplicated
    )
    expected_token_ids = encode_with_tiktoken(
        load_multilingual_tokenizer(spark), [row.text for row in mixed]
    )
    actual = to_multiset(
        (row.doc_id, row.n_tokens, *row.token_ids) for row in results["encoding"]
    )
    assert actual == to_multiset(
        (row.doc_id, len(ids), *ids) for row, ids in zip(mixed, expected_token_ids)
    )


def test_full_run_matches_running_stages_individually(spark, folder, results):
    actual = corpus_pipeline.run(spark, folder).select("doc_id", "n_tokens").collect()
    assert to_multiset(actual) == to_multiset(
        (row.doc_id, row.n_tokens) for row in results["encoding"]
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, folder):
    docs = create_documents_df(spark, make_edge_case_documents())
    ids = [row[:1] for row in make_edge_case_documents()]
    ids_by_stage = {
        name: stage(spark, docs, folder).select("doc_id").collect()
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert (
        to_multiset(ids_by_stage["toxicity"])
        == to_multiset(ids_by_stage["encoding"])
        == to_multiset(ids)
    )
    assert to_multiset(ids) - to_multiset(
        ids_by_stage["near_duplicates"]
    ) == to_multiset([(9002,), (9003,), (9008,), (9009,)])
    assert ids_by_stage["mixing"] and set(ids_by_stage["mixing"]) <= set(ids)


def test_empty_input_returns_no_rows(spark, folder):
    assert not any(run_pipeline_stages(spark, [], folder).values())
