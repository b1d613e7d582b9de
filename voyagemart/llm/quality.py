"""Quality filtering with fixed thresholds and robust outlier detection per language and source, without UDFs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs
from voyagemart.llm.columns import (
    PassthroughColumns,
    pack_passthrough_columns,
    quoted,
    sanitize_text,
    unpack_passthrough_columns,
)
from voyagemart.llm.covariance import RobustCovariance, chi_square_quantile
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import Scratch, materialize

REPEAT_WINDOW_SIZE = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_non_letters",
)

# Feature name -> (variance-stabilising transform, scale). The scale is a difference considered negligible.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "word_variety": ("log1p(n_distinct_words) / log1p(n_words)", 0.04),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.03),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.08),
    "non_letters": ("asin(sqrt(n_non_letters / word_chars))", 0.1),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.15),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated n-grams. ``support`` is the fraction of a cohort assumed to be inliers, and ``false_alarms`` is the
    false positive rate of the distance threshold for normally distributed features. A group with fewer than
    ``min_cohort`` texts falls back to a broader cohort: first its language, then the whole corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.75
    false_alarms: float = 1e-6
    min_cohort: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    groups: Sequence[str] = ("lang", "source"),
    carry: PassthroughColumns = None,
) -> DataFrame:
    """Add the full-text ``STATISTICS``, ``base_failed``, the Mahalanobis ``distance`` and ``kept``.

    Fits a minimum covariance determinant estimate per cohort on the ``FEATURES`` of all texts that pass the base rules.
    A text is kept if it passes those rules and is within the distance threshold of its cohort.

    Null text is treated as empty and fails the base rules. Texts that fail them have a null distance. Null is a regular
    grouping value in ``groups``. Duplicate rows are each counted and get the same result, as do ties. Empty input
    returns no rows.
    """
    group_keys = ", ".join(f"CAST({quoted(name)} AS string)" for name in groups)
    cohort_keys = ", ".join(
        f"to_json(slice(array({group_keys}), 1, {depth}))"
        for depth in range(len(groups), -1, -1)
    )
    texts = docs.selectExpr(
        pack_passthrough_columns(docs, carry),
        f"array({cohort_keys}) AS cohorts",
        f"{sanitize_text(text)} AS text",
    )
    base_failed_expr = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    # Round to multiples of 1/64, which sum exactly, so the estimates do not depend on row order.
    feature_exprs = (
        f"IF(base_failed, NULL, rint({expr} / {scale}D * 64) / 64) AS {name}"
        for name, (expr, scale) in FEATURES.items()
    )
    features = materialize(
        _compute_text_statistics(texts)
        .selectExpr("*", f"{base_failed_expr} AS base_failed")
        .selectExpr("*", *feature_exprs)
    )

    estimator = RobustCovariance(list(FEATURES), rules.support)
    with Scratch(docs.sparkSession, "quality") as scratch:
        valid_docs = features.filter("NOT base_failed")
        cohort_assignments = scratch.keep(_assign_cohorts(valid_docs, rules.min_cohort))
        cohort_features = valid_docs.selectExpr("explode(cohorts) AS cohort", *FEATURES)
        training_points = scratch.keep(
            cohort_features.join(cohort_assignments, "cohort", "left_semi")
        )
        models = materialize(
            cohort_assignments.join(
                estimator.fit(training_points, scratch.keep), "cohort"
            )
        )

    max_distance = chi_square_quantile(1 - rules.false_alarms, len(FEATURES)) ** 0.5
    scored = (
        null_safe_join(features.selectExpr("*", "cohorts[0] AS own"), models, ["own"])
        .selectExpr("*", f"sqrt({estimator.squared_distance}) AS distance")
        .selectExpr("*", f"NOT base_failed AND distance <= {max_distance}D AS kept")
    )
    return unpack_passthrough_columns(
        scored, *STATISTICS, "base_failed", "distance", "kept"
    )


def _compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``STATISTICS`` columns, computed per row without a shuffle."""
    normalized_text = reduce(
        lambda expr, code: f"replace({expr}, chr({code}), ' ')",
        range(ord("\t"), ord("\r") + 1),
        "text",
    )
    tokenized = texts.selectExpr(
        "*",
        f"array_remove(split({normalized_text}, ' '), '') AS words",
        r"filter(split(text, '\n'), line -> line RLIKE r'[^ \t-\r]') AS lines",
    )
    coverage_increments = f"transform(starts, (start, i) -> least({REPEAT_WINDOW_SIZE}, start - get(starts, i - 1)))"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({coverage_increments}, 0, (total, more) -> total + more)",
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(hashes))",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^\p{L} \t-\r\p{M}]')",
    }
    with_repeats = _with_repeated_windows(
        tokenized.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
    )
    statistic_exprs = (f"bigint({count_exprs[name]}) AS {name}" for name in STATISTICS)
    return with_repeats.selectExpr(*texts.drop("text").columns, *statistic_exprs)


def _with_repeated_windows(texts: DataFrame) -> DataFrame:
    """Add ``starts``, the sorted start positions of repeated n-grams, computed from ``words`` and their ``hashes``.

    N-grams are first sorted as packed integers, with a hash in the upper 32 bits and the position in the lower 32.
    Only those that share a hash are then built as strings and compared.
    """
    ngram_hash = " ^ ".join(
        f"(hashes[at + {shift}] << {shift})" for shift in range(REPEAT_WINDOW_SIZE)
    )
    last_start = f"size(hashes) - {REPEAT_WINDOW_SIZE}"
    packed_ngrams = f"IF({last_start} > 0, transform(sequence(0, {last_start}), at -> coalesce(({ngram_hash}) << 32 | at, 0)), array())"
    candidates = "filter(numbers, (this, i) -> this >> 32 IN (get(numbers, i - 1) >> 32, get(numbers, i + 1) >> 32))"
    start = f"int(number & {(1 << 32) - 1}) + 1"
    ngram_struct = f"named_struct('words', concat_ws(' ', slice(words, {start}, {REPEAT_WINDOW_SIZE})), 'start', {start})"
    repeated_ngrams = "filter(windows, (this, i) -> this.words IN (get(windows, i - 1).words, get(windows, i + 1).words))"
    return (
        texts.selectExpr("*", f"sort_array({packed_ngrams}) AS numbers")
        .selectExpr(
            "*",
            f"sort_array(transform({candidates}, number -> {ngram_struct})) AS windows",
        )
        .selectExpr("*", f"sort_array({repeated_ngrams}.start) AS starts")
    )


def _assign_cohorts(valid_docs: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each group (``own``) to its most specific ``cohort`` of sufficient size, falling back to the broadest."""
    groups = (
        valid_docs.groupBy("cohorts")
        .count()
        .selectExpr("*", "cohorts[0] AS own", "size(cohorts) - 1 AS widest")
    )
    candidates = groups.selectExpr("*", "posexplode(cohorts) AS (width, cohort)")
    cohort_sizes = candidates.groupBy("cohort").agg(*exprs("sum(count) AS texts"))
    eligible = null_safe_join(candidates, cohort_sizes, ["cohort"]).filter(
        f"texts >= {min_cohort_size} OR width = widest"
    )
    return eligible.groupBy("own").agg(*exprs("min_by(cohort, width) AS cohort"))
