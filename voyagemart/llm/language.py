"""Language identification using a nearest-centroid classifier over character n-gram TF-IDF vectors."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.sql import exprs, literal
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
from voyagemart.llm.texts import chunk_text
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import materialize

UNDETERMINED = "und"
TRAINING_SAMPLE_LIMITS = SampleLimits(texts=4_000, text_bytes=12 << 20)

# (bucket indices in ascending order, corresponding values)
SparseVector = tuple[np.ndarray, np.ndarray]

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
_SIMILARITY_BINS = 1000


@dataclass(frozen=True)
class LanguageSettings:
    """Model settings. N-grams of 1 to ``longest_gram`` characters are hashed into ``2 ** bucket_bits`` buckets.

    A model has up to ``centroids`` vectors of that length per language and is shipped to every task, so training fails
    if the number of labels would make it larger than ``max_model_bytes``.
    """

    longest_gram: int = 4
    bucket_bits: int = 16
    centroids: int = 4
    max_model_bytes: int = 256 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket IDF weights, a matrix with one unit-length centroid per column, and the language of each centroid."""

    settings: LanguageSettings
    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]

    def nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest centroid's language, its cosine similarity, and the text's distinct n-gram count."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, 0
        buckets, values = _compute_tfidf_vector(text, self.settings, self.idf)
        similarities = values @ self.centroids.take(buckets, axis=0)
        return (
            self.languages[similarities.argmax()],
            min(float(similarities.max()), 1.0),
            len(buckets),
        )


def train_language_model(
    docs: DataFrame,
    sample_limits: SampleLimits = TRAINING_SAMPLE_LIMITS,
    settings: LanguageSettings = LanguageSettings(),
    *,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Compute IDF over all labelled texts, then fit per-language centroids on a sample bounded by ``sample_limits``.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled_df = docs.selectExpr(
        f"{sanitize_text(text)} AS text", f"CAST({quoted(label)} AS string) AS label"
    ).filter(r"label IS NOT NULL AND text RLIKE r'\p{L}'")
    idf = _compute_idf(labelled_df, settings)
    vectors_by_language = defaultdict(list)
    for sample_text, language in sample_labelled_texts(
        labelled_df.selectExpr("label", *TEXT_SUMMARY_EXPRS), labelled_df, sample_limits
    ):
        vectors_by_language[language].append(
            _compute_tfidf_vector(sample_text, settings, idf)
        )
    if (
        len(vectors_by_language) * settings.centroids * idf.nbytes
        > settings.max_model_bytes
    ):
        raise ValueError(
            f"{len(vectors_by_language)} languages need more than max_model_bytes; use fewer buckets or centroids"
        )

    labelled_centroids = [
        (lang, centroid)
        for lang in sorted(vectors_by_language)
        for centroid in _fit_spherical_kmeans(vectors_by_language[lang], settings)
    ]
    centroids = np.array(
        [centroid for _, centroid in labelled_centroids], np.float32
    ).reshape(len(labelled_centroids), len(idf))
    return LanguageModel(
        settings,
        idf,
        np.ascontiguousarray(centroids.T),
        [lang for lang, _ in labelled_centroids],
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    trusted: str = "true",
    tolerance: float = 0.5,
    carry: PassthroughColumns = None,
) -> DataFrame:
    """Classify each full text, adding its ``nearest`` language, cosine ``similarity``, ``rejected`` and ``language``.

    A text is rejected if its cosine distance (1 - similarity) is at least ``baseline + tolerance * (1 - baseline)``.
    ``language`` is ``und`` for rejected texts and the nearest language otherwise. Short texts are further from every
    centroid, so the baseline is the median distance of texts with the same nearest language and a similar n-gram count,
    falling back to that language's largest median. Medians use all rows that match the SQL predicate ``trusted``.
    Restrict it to the training texts if much of the corpus may be in other languages.

    Texts that are null or have no letters are rejected, with nearest language ``und`` and similarity 0. Ties go to the
    language that sorts first. Duplicate rows are all counted and get the same result. Empty input returns no rows.
    """
    prediction_type = pa.struct(
        {"nearest": pa.string(), "similarity": pa.float64(), "grams": pa.int32()}
    )

    @F.arrow_udf("nearest string, similarity double, grams int")
    def nearest_centroid(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.nearest(value.as_py()) for value in texts], prediction_type
        )

    prediction = nearest_centroid(F.expr(sanitize_text(text))).alias("found")
    scored_df = materialize(
        docs.select(
            F.expr(pack_passthrough_columns(docs, carry)),
            F.expr(trusted).alias("trusted"),
            prediction,
        ).selectExpr(
            "carried",
            "trusted",
            "found.nearest",
            "found.similarity",
            "int(log2(found.grams + 1)) AS size",
        )
    )
    baseline_similarity = (
        "coalesce(try_element_at(medians, size), array_min(map_values(medians)), 0)"
    )
    classified_df = (
        null_safe_join(
            scored_df,
            materialize(_compute_median_similarities(scored_df.filter("trusted"))),
            ["nearest"],
        )
        .selectExpr(
            "*", f"similarity <= (1 - {tolerance}D) * {baseline_similarity} AS rejected"
        )
        .selectExpr("*", f"IF(rejected, {literal(UNDETERMINED)}, nearest) AS language")
    )
    return unpack_passthrough_columns(
        classified_df, "nearest", "similarity", "rejected", "language"
    )


def count_ngrams(text: str, settings: LanguageSettings) -> SparseVector:
    """Count n-grams per hash bucket, ignoring case and collapsing each run of non-letter ASCII to one space."""
    accumulated = None
    for chunk in chunk_text(text):
        code_points = np.frombuffer(f" {chunk.lower()} ".encode("utf-32-le"), "<u4")
        is_word_char = (code_points >= 128) | (code_points - ord("a") < 26)
        code_points = np.where(is_word_char, code_points, ord(" "))[
            np.append(True, is_word_char[1:] | is_word_char[:-1])
        ]
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for length in range(1, settings.longest_gram):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER
            )
        buckets, counts = np.unique(
            np.concatenate(ngram_hashes) >> (32 - settings.bucket_bits),
            return_counts=True,
        )
        if accumulated:
            totals = np.bincount(
                np.append(accumulated[0], buckets), np.append(accumulated[1], counts)
            )
            buckets = np.flatnonzero(totals)
            counts = totals[totals > 0]
        accumulated = buckets, counts
    return accumulated


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _compute_tfidf_vector(
    text: str, settings: LanguageSettings, idf: np.ndarray
) -> SparseVector:
    buckets, counts = count_ngrams(text, settings)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(buckets)
    return buckets, values / np.sqrt(values @ values)


def _compute_idf(labelled_df: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute IDF from per-partition document frequencies. An extra bucket holds the total document count."""
    num_buckets = 1 << settings.bucket_bits

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(num_buckets + 1, np.int64)
        for batch in batches:
            doc_counts[num_buckets] += len(batch)
            for text in batch["text"]:
                doc_counts[count_ngrams(text.as_py(), settings)[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = labelled_df.select("text").mapInArrow(
        count_doc_frequencies, "bucket bigint, texts bigint"
    )
    doc_frequencies = np.zeros(num_buckets + 1)
    for bucket, doc_count in partial_counts.groupBy("bucket").sum("texts").collect():
        doc_frequencies[bucket] = doc_count
    return (
        1
        + np.log(
            (1 + doc_frequencies[num_buckets]) / (1 + doc_frequencies[:num_buckets])
        )
    ).astype(np.float32)


def _fit_spherical_kmeans(
    vectors: list[SparseVector], settings: LanguageSettings
) -> list[np.ndarray]:
    """Fit spherical k-means, initialised with equal-sized groups of texts by length. Empty clusters are dropped."""
    vectors = sorted(vectors, key=lambda vector: len(vector[0]))
    assignments = [
        index * settings.centroids // len(vectors) for index in range(len(vectors))
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((settings.centroids, 1 << settings.bucket_bits), np.float32)
        for cluster, (buckets, values) in zip(assignments, vectors):
            sums[cluster][buckets] += values
        centroids = [total / np.linalg.norm(total) for total in sums if total.any()]
        centroid_matrix = np.stack(centroids, axis=1)
        prev_assignments = assignments
        assignments = [
            (values @ centroid_matrix.take(buckets, axis=0)).argmax()
            for buckets, values in vectors
        ]
        if assignments == prev_assignments:
            break
    return centroids


def _compute_median_similarities(scored_df: DataFrame) -> DataFrame:
    """Compute similarity ``medians`` by size for each ``nearest`` language. Rounding bounds the distinct values."""
    median_expr = f"percentile(floor(similarity * {_SIMILARITY_BINS}), 0.5) / {_SIMILARITY_BINS} AS median"
    medians_by_size = scored_df.groupBy("nearest", "size").agg(*exprs(median_expr))
    return medians_by_size.groupBy("nearest").agg(
        *exprs("map_from_entries(collect_list(struct(size, median))) AS medians")
    )
