import math
from collections import Counter
from itertools import accumulate, count

import pytest

from tests.llm.support import (
    assert_passthrough_columns_unchanged,
    make_edge_case_documents,
    create_documents_df,
)
from voyagemart.llm.mixing import MixtureSettings, mix_sources, poisson_quantile


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(21000).selectExpr(
        "id AS doc_id", "'some text' AS text", source_expr
    )


def compute_source_proportions(mixed_df):
    counts = dict(mixed_df.groupBy("source").count().collect())
    return {
        source: row_count / sum(counts.values()) for source, row_count in counts.items()
    }, sum(counts.values())


def test_poisson_quantile_inverts_cdf(spark):
    def compute_expected_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
            if mean
            else 0
        )

    cases = [
        (p, mean)
        for p in (1e-9, 0.2, 0.5, 0.9, 0.999999)
        for mean in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    quantiles_df = spark.createDataFrame(cases, "p double, mean double").selectExpr(
        poisson_quantile("p", "mean")
    )
    assert [row[0] for row in quantiles_df.collect()] == [
        compute_expected_quantile(*case) for case in cases
    ]


def test_source_proportions_match_target_weights(skewed):
    proportions, row_count = compute_source_proportions(
        mix_sources(skewed, MixtureSettings({"web": 1, None: 3, "absent": 5}, epochs=2))
    )
    assert proportions == pytest.approx({"web": 0.25, None: 0.75}, abs=0.01)
    assert row_count == pytest.approx(42000, rel=0.02)


def test_default_weights_scale_with_square_root_of_source_size(skewed):
    proportions, _ = compute_source_proportions(mix_sources(skewed))
    assert proportions == pytest.approx(
        {"web": 4 / 7, "books": 2 / 7, None: 1 / 7}, abs=0.01
    )


def test_order_is_global_and_independent_of_partitioning(skewed):
    mixed = mix_sources(skewed).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert {row.source for row in mixed[:100]} == {"web", "books", None}
    assert mix_sources(skewed.repartition(5)).collect() == mixed
    assert mix_sources(skewed, MixtureSettings(seed=1)).first() != mixed[0]


def test_heavily_upsampled_document_has_each_copy_index_once(skewed):
    rare_source_df = skewed.selectExpr(
        "doc_id", "text", "IF(doc_id = 0, 'rare', source) AS source"
    )
    mixed = mix_sources(
        rare_source_df, MixtureSettings({"rare": 1}, epochs=0.1)
    ).collect()
    assert sorted(row.copy for row in mixed) == list(range(1, mixed[0].copies + 1))
    assert len(mixed) == pytest.approx(2100, rel=0.1)


def test_upsamples_all_edge_case_rows(spark):
    rows = make_edge_case_documents()
    mixed = mix_sources(
        create_documents_df(spark, rows), MixtureSettings(exponent=1, epochs=12)
    ).collect()
    copies = {row.doc_id: row.copies for row in mixed}
    input_counts = Counter(row[0] for row in rows)
    assert Counter(row.doc_id for row in mixed) == {
        doc_id: row_count * copies[doc_id] for doc_id, row_count in input_counts.items()
    }
    assert_passthrough_columns_unchanged(mixed, "rate", "copy")


def test_can_select_subset_of_passthrough_struct_fields(skewed):
    nested_df = mix_sources(
        skewed.selectExpr("*", "struct(*) AS whole"), carry=["whole"]
    )
    assert nested_df.select("whole.doc_id", "whole.text").take(3) == mix_sources(
        skewed
    ).select("doc_id", "text").take(3)


def test_empty_input_or_empty_weights_return_no_rows(spark, skewed):
    assert mix_sources(create_documents_df(spark, [])).count() == 0
    assert mix_sources(skewed, MixtureSettings({})).count() == 0


def test_negative_weight_raises():
    with pytest.raises(ValueError):
        MixtureSettings({"web": -1})
