import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    assert_passthrough_columns_unchanged,
    make_edge_case_documents,
    to_multiset,
    create_documents_df,
    generate_text,
    split_words,
)
from voyagemart.llm.covariance import (
    RobustCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from voyagemart.llm.quality import evaluate_quality
from voyagemart.runtime.scratch import materialize


def compute_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_tabular_text(seed):
    return " | ".join(generate_text(seed).split())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    # These texts are deliberately corrupted for the test.
    low_quality_texts = [
        generate_tabular_text(1),
        generate_text(2).upper(),
        "### ".join(generate_text(3).split()),
        " ".join(map(str, range(1000, 1100))),
    ]
    return [
        *((i, generate_text(i, 40 + i), "aa", "web") for i in range(100)),
        *((100 + i, text, "aa", "web") for i, text in enumerate(low_quality_texts * 4)),
        *((200 + i, generate_tabular_text(i), "bb", "tables") for i in range(60)),
        (300, generate_text(300), "bb", "tables"),
        (301, generate_tabular_text(301), "aa", "tiny"),
        *(
            (
                400 + i,
                "".join(rng.choices(["a ", "b ", "a\n", "\t"], k=i)),
                "cc",
                "noise",
            )
            for i in range(45)
        ),
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def judged(spark, rows):
    return evaluate_quality(create_documents_df(spark, rows)).collect()


def test_statistics_match_brute_force(rows, judged):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = to_multiset([row[column] for column in columns] for row in judged)
    assert actual == to_multiset(
        (row[0], *compute_base_statistics(row[1])) for row in rows
    )
    assert_passthrough_columns_unchanged(judged, "kept", "distance")


def test_rejects_low_quality_text_and_keeps_prose(judged):
    kept_by_id = {row.doc_id: row.kept for row in judged}
    assert all(kept_by_id[doc_id] for doc_id in (*range(100), None, 9007, 9008, 9009))
    assert not any(kept_by_id[doc_id] for doc_id in range(100, 116))
    assert all(
        row.kept is False and row.distance is None for row in judged if row.base_failed
    )


def test_baseline_is_per_source_with_language_fallback_for_small_sources(judged):
    kept_by_id = {row.doc_id: row.kept for row in judged}
    assert all(kept_by_id[doc_id] for doc_id in range(200, 260))
    assert not kept_by_id[300] and not kept_by_id[301]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0


def test_chi_square_quantiles_match_published_tables():
    actual = [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.5, 5),
        chi_square_quantile(0.999, 6),
    ]
    assert actual == pytest.approx([7.378, 4.351, 22.458], abs=0.001)


def test_robust_covariance_matches_exhaustive_subset_search(spark, uncoalesced):
    rng = np.random.default_rng(5)
    inliers = rng.multivariate_normal([50, 0], [[400, 360], [360, 400]], 13)
    points = np.vstack([inliers, rng.normal([90, -60], 2, (3, 2))])

    def fit_subset(subset, support_fraction):
        consistency_factor = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, 2), 4
        )
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + np.eye(2)

    def compute_squared_mahalanobis(mean, covariance):
        return np.einsum(
            "ni,ij,nj->n", points - mean, np.linalg.inv(covariance), points - mean
        )

    subset_fits = (
        fit_subset(points[list(indices)], 0.75)
        for indices in combinations(range(16), 12)
    )
    raw_fit = min(subset_fits, key=lambda fit: np.linalg.det(fit[1]))
    expected = compute_squared_mahalanobis(
        *fit_subset(
            points[
                compute_squared_mahalanobis(*raw_fit) <= chi_square_quantile(0.975, 2)
            ],
            0.975,
        )
    )

    points_df = spark.createDataFrame(
        [("one", n, *xy) for n, xy in enumerate(points.tolist())],
        ["cohort", "at", "x", "y"],
    )
    estimator = RobustCovariance(["x", "y"])
    distances_df = (
        points_df.join(estimator.fit(points_df, materialize), "cohort")
        .orderBy("at")
        .selectExpr(estimator.squared_distance)
    )
    assert [row[0] for row in distances_df.collect()] == pytest.approx(
        expected.tolist()
    )
    assert expected[13:].min() > 50
