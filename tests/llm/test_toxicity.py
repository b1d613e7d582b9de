import random

import numpy as np
import pytest

from tests.llm.support import (
    assert_passthrough_columns_unchanged,
    make_edge_case_documents,
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from voyagemart.llm.sampling import (
    TEXT_SUMMARY_EXPRS,
    SampleLimits,
    sample_labelled_texts,
)
from voyagemart.llm.textcnn import CnnSettings, TextCnn, hash_words
from voyagemart.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    train_toxicity_model,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic words used only for testing.
TOXIC_WORDS = ("grobnik", "flarg", "zubwit")


def generate_labelled_text(doc_id):
    words = generate_text(doc_id, 50).split()
    if doc_id % 5 == 0:
        words.insert(doc_id % 50, TOXIC_WORDS[doc_id % 3].upper() + "!")
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    toxic_suffix_doc = (8000, generate_text("long", 60_000) + " flarg", "bb", "web")
    return [
        *(
            (doc_id, generate_labelled_text(doc_id), "aa", "web")
            for doc_id in range(400)
        ),
        toxic_suffix_doc,
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def judged(spark, rows):
    label_rows = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        (0, 1),
        (301, None),
        (None, 1),
        (77777, 1),
    ]
    docs_df = create_documents_df(spark, rows)
    labels_df = with_conflicting_columns(
        spark.createDataFrame(label_rows, LABELS_SCHEMA)
    )
    return classify_toxicity(
        docs_df, train_toxicity_model(docs_df, labels_df), labels_df
    ).collect()


def test_classifies_unseen_documents_using_full_text(judged):
    assert {row.doc_id for row in judged if row.rejected} == {*range(0, 400, 5), 8000}


def test_scores_all_edge_case_rows(rows, judged):
    scores = {row.doc_id: row.score for row in judged}
    assert to_multiset(row[:4] for row in judged) == to_multiset(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[9001] == scores[9002] and scores[9007] == scores[9008]
    assert_passthrough_columns_unchanged(judged, "score", "rejected")


def test_rejects_nothing_without_both_label_classes(spark, rows):
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(20)], LABELS_SCHEMA
    )
    for input_rows in (rows[:20], []):
        docs_df = create_documents_df(spark, input_rows)
        assert classify_toxicity(
            docs_df, train_toxicity_model(docs_df, labels_df), labels_df
        ).filter("NOT rejected").count() == len(input_rows)


def test_calibrates_threshold_per_language(spark):
    scored_rows = [
        ("shy", 0.1, 0),
        ("shy", 0.305, 1),
        (None, 0.705, 0),
        (None, 1.0, 1),
        ("clear", 0.0, 0),
    ] * 10
    scored_rows += [("thin", 0.95, 0)]
    thresholds_df = calibrate_thresholds(
        spark.createDataFrame(scored_rows, "language string, score double, label int")
    )
    assert dict(thresholds_df.collect()) == {
        "shy": 0.3,
        None: 0.71,
        "clear": 0.5,
        "thin": 0.5,
    }


def test_wide_filters_learn_word_order():
    def make_example(seed):
        words = generate_text(seed, 10).split()
        words.insert(
            random.Random(seed).randrange(10), "you rat" if seed % 2 else "rat you"
        )
        return " ".join(words), seed % 2

    model = TextCnn.train([make_example(seed) for seed in range(600)])
    assert all(
        (model.score(text) >= 0.5) == label
        for text, label in map(make_example, range(600, 700))
    )


def test_gradients_match_finite_differences():
    examples = [
        (generate_labelled_text(doc_id), int(doc_id % 5 == 0)) for doc_id in range(40)
    ]
    model = TextCnn.train(examples, CnnSettings(epochs=1, min_steps=0))
    text = generate_labelled_text(45)
    _, _, (filter_grads, *_) = model._gradients(model._rows(hash_words(text)), 0)
    max_grad_index = np.unravel_index(np.abs(filter_grads).argmax(), filter_grads.shape)
    initial_loss = -np.log1p(-model.score(text))
    model.filters[max_grad_index] += 1e-3
    assert (-np.log1p(-model.score(text)) - initial_loss) / 1e-3 == pytest.approx(
        filter_grads[max_grad_index], rel=0.05
    )


@pytest.mark.parametrize("bound", [SampleLimits(100, 10**9), SampleLimits(10**6, 1000)])
def test_sampling_respects_limits_and_preserves_minority_class(spark, bound):
    texts_df = spark.range(9000).selectExpr(
        "format_string('text %05d', least(id, 6000)) AS text", "int(id < 20) AS label"
    )
    sample = list(
        sample_labelled_texts(
            texts_df.selectExpr("label", *TEXT_SUMMARY_EXPRS), texts_df, bound
        )
    )
    assert 80 <= len(set(sample)) == len(sample) <= 100
    assert sum(label for _, label in sample) == 20
    assert (
        list(
            sample_labelled_texts(
                texts_df.repartition(3).selectExpr("label", *TEXT_SUMMARY_EXPRS),
                texts_df,
                bound,
            )
        )
        == sample
    )
