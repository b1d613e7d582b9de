"""Toxicity classification using a text CNN trained on a bounded sample, with per-language thresholds."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.sql import exprs
from voyagemart.llm.columns import (
    PassthroughColumns,
    pack_passthrough_columns,
    quoted,
    sanitize_text,
    unpack_passthrough_columns,
)
from voyagemart.llm.sampling import (
    TEXT_SUMMARY_EXPRS,
    SampleLimits,
    sample_labelled_texts,
)
from voyagemart.llm.textcnn import CnnSettings, TextCnn
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import materialize

TRAINING_SAMPLE_LIMITS = SampleLimits(texts=10_000, text_bytes=32 << 20)

# One fold is held out from training so that calibration always includes scores of unseen texts.
_NUM_FOLDS = 10
_THRESHOLD_STEPS = 100
# Penalty, in misclassified rows, for moving a threshold from 0.5 to either 0 or 1.
_THRESHOLD_SHIFT_PENALTY = 2


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = TRAINING_SAMPLE_LIMITS,
    settings: CnnSettings = CnnSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> TextCnn:
    """Train the classifier on a sample of the documents labelled 0 or 1, bounded by ``sample_limits``.

    Other labels, including null, are ignored, and a key with both labels is treated as toxic. If either class is
    missing, the model classifies everything as non-toxic. The model's size is bounded by ``settings``.
    """
    texts = docs.selectExpr(f"{quoted(key)} AS key", f"{sanitize_text(text)} AS text")
    candidates = texts.selectExpr("key", *TEXT_SUMMARY_EXPRS).join(
        _get_valid_labels(labels, key, label), "key"
    )
    return TextCnn.train(
        sample_labelled_texts(
            candidates.filter(f"pmod(digest, {_NUM_FOLDS}) > 0"), texts, sample_limits
        ),
        settings,
    )


def classify_toxicity(
    docs: DataFrame,
    model: TextCnn,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    label: str = "toxic",
    carry: PassthroughColumns = None,
) -> DataFrame:
    """Add the toxicity ``score``, based only on the full text, the per-language ``threshold``, and ``rejected``.

    A row is rejected if its score is at or above the threshold. Thresholds are calibrated on all labelled documents
    and default to 0.5 for languages that have none.

    Null text is scored as an empty string, and null is treated as a separate language. Duplicate rows are preserved
    and get the same result. Empty input returns no rows.
    """

    @F.arrow_udf("double")
    def score_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(value.as_py()) for value in texts], pa.float64())

    columns = exprs(
        pack_passthrough_columns(docs, carry),
        f"{quoted(key)} AS key",
        f"CAST({quoted(language)} AS string) AS language",
    )
    scored = materialize(
        docs.select(
            *columns, score_toxicity(F.expr(sanitize_text(text))).alias("score")
        )
    )
    thresholds = materialize(
        calibrate_thresholds(scored.join(_get_valid_labels(labels, key, label), "key"))
    )
    with_thresholds = null_safe_join(scored, thresholds, ["language"]).fillna(
        {"threshold": 0.5}
    )
    return unpack_passthrough_columns(
        with_thresholds.selectExpr("*", "score >= threshold AS rejected"),
        "score",
        "threshold",
        "rejected",
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` per ``language`` that minimises misclassifications, given ``score`` and ``label``.

    Searches a histogram of the scores in steps of 0.01. A penalty keeps thresholds near 0.5 when labels are sparse.
    """
    steps = _THRESHOLD_STEPS
    histograms = (
        scored.groupBy(*exprs("language", "label", f"floor(score * {steps}) AS step"))
        .count()
        .groupBy("language")
        .agg(*exprs("collect_list(struct(label, step, count)) AS bins"))
    )
    error_count = "aggregate(bins, 0L, (total, bin) -> total + IF((bin.step >= cut) = (bin.label = 1), 0, bin.count))"
    cost = f"{error_count} + {_THRESHOLD_SHIFT_PENALTY} * abs(2 * cut / {steps} - 1)"
    best_step = f"array_min(transform(sequence(1, {steps - 1}), cut -> named_struct('cost', {cost}, 'cut', cut))).cut"
    return histograms.selectExpr("language", f"{best_step} / {steps} AS threshold")


def _get_valid_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    typed_labels = labels.selectExpr(
        f"{quoted(key)} AS key", f"try_cast({quoted(label)} AS int) AS label"
    )
    return (
        typed_labels.filter("label IN (0, 1)")
        .groupBy("key")
        .agg(*exprs("max(label) AS label"))
    )
