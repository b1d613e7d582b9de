from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    assert_passthrough_columns_unchanged,
    make_edge_case_documents,
    to_multiset,
    create_documents_df,
    generate_text,
)
from voyagemart.llm.language import (
    LanguageSettings,
    count_ngrams,
    identify_languages,
    train_language_model,
)
from voyagemart.llm.sampling import SampleLimits


def texts(doc_ids):
    languages = {doc_id: list(SYLLABLES)[doc_id % 3] for doc_id in doc_ids}
    return [
        (doc_id, generate_text(doc_id, 3 + doc_id % 90, language), language, "web")
        for doc_id, language in languages.items()
    ]


def generate_greek_text(seed):
    return generate_text(seed, 40).translate(
        str.maketrans("kromitunesalp", "κρομιτυνεσαλπ")
    )


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (1000, None, "aa", "web"),
        (1001, "123 ...", "digits", "web"),
        (1002, generate_text(1), None, "web"),
    ]
    return train_language_model(
        create_documents_df(spark, texts(range(300)) + unusable_rows),
        SampleLimits(90, 10**6),
    )


@pytest.fixture(scope="module")
def rows():
    unknown_language_rows = [
        (2000, generate_greek_text(0), None, None),
        (2001, "12 + 3 = 15 🙂", None, None),
    ]
    mixed_language_row = (
        2002,
        generate_text(1, 300, "aa") + " " + generate_text(2, 50_000, "cc"),
        None,
        None,
    )
    return [
        *texts(range(300, 600)),
        *unknown_language_rows,
        mixed_language_row,
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def identified(spark, model, rows):
    return identify_languages(create_documents_df(spark, rows), model).collect()


def test_identifies_language_of_unseen_texts(identified):
    assert all(
        row.nearest == row.lang for row in identified if row.doc_id in range(300, 600)
    )
    assert (
        sum(
            row.language == row.lang
            for row in identified
            if row.doc_id in range(300, 600)
        )
        >= 297
    )
    assert [row.nearest for row in identified if row.doc_id == 2002] == ["cc"]


def test_rejects_text_far_from_all_centroids(identified):
    [row] = (row for row in identified if row.doc_id == 2000)
    assert row.nearest in SYLLABLES and row.rejected and row.language == "und"


def test_trusted_rows_set_threshold_when_most_texts_are_in_unknown_language(
    spark, model
):
    docs = create_documents_df(
        spark,
        texts(range(90))
        + [(-seed, generate_greek_text(seed), None, None) for seed in range(1, 500)],
    )
    identified = identify_languages(docs, model, trusted="lang IS NOT NULL").collect()
    assert all(row.rejected == (row.lang is None) for row in identified)


def test_handles_edge_case_rows(rows, identified):
    assert to_multiset(row[:4] for row in identified) == to_multiset(rows)
    undetermined = {
        (row.doc_id, row.similarity, row.rejected)
        for row in identified
        if row.nearest == "und"
    }
    assert undetermined == {(doc_id, 0, True) for doc_id in (2001, 9001, 9002, 9003)}
    assert all(0 <= row.similarity <= 1 for row in identified)
    assert_passthrough_columns_unchanged(identified, "rejected", "language")


def test_idf_covers_all_texts_and_each_language_has_multiple_unit_centroids(model):
    doc_freqs = Counter(
        bucket
        for row in texts(range(300))
        for bucket in count_ngrams(row[1], model.settings)[0].tolist()
    )
    assert model.idf[list(doc_freqs)] == pytest.approx(
        1 + np.log(301 / (1 + np.array(list(doc_freqs.values()))))
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    assert (
        set(model.languages) == set(SYLLABLES)
        and min(Counter(model.languages).values()) > 1
    )


def test_ngram_counts_match_brute_force():
    normalized = " olá olá mundo "
    ngrams = Counter(
        normalized[start : start + size]
        for size in (1, 2, 3, 4)
        for start in range(len(normalized) - size + 1)
    )
    _, counts = count_ngrams("OLÁ, 12 olá\n\nMundo!", LanguageSettings(bucket_bits=24))
    assert sorted(counts) == sorted(ngrams.values())


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = create_documents_df(spark, [])
    assert identify_languages(empty_df, model).count() == 0
    identified_df = identify_languages(
        create_documents_df(spark, texts(range(3))), train_language_model(empty_df)
    )
    assert {row.language for row in identified_df.collect()} == {"und"}


def test_exceeding_model_size_limit_raises(spark):
    with pytest.raises(ValueError, match="3 languages"):
        train_language_model(
            create_documents_df(spark, texts(range(9))),
            settings=LanguageSettings(max_model_bytes=2 << 20),
        )
