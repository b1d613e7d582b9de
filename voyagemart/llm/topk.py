"""Exact top-k search by integer inner product, using distributed histograms for selection."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs
from voyagemart.llm.columns import quoted
from voyagemart.operators.ordering import with_row_number
from voyagemart.runtime.scratch import Scratch, new_scratch_path

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

_NUM_BINS = 512
_SCORE_BATCH_SIZE = 1 << 18
_MAX_SCORE = 1 << 61
# Maps each dtype to the bound up to which it represents integers exactly. Ordered fastest to multiply first.
_EXACT_INTEGER_LIMITS = {np.float32: 1 << 24, np.float64: 1 << 53, np.int64: 1 << 62}


def quantize_vector(vector: str, scale: int) -> str:
    """Build SQL for elementwise ``floor(scale * x)``. A null vector or a null or non-finite element yields null."""
    all_finite = f"forall({quoted(vector)}, x -> abs(double(x)) < double('Infinity'))"
    return f"IF({all_finite}, transform({quoted(vector)}, x -> floor({scale} * double(x))), NULL)"


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Keys and vector elements are integers. Queries are sent to tasks in blocks of at most ``queries_per_block``, and
    the corpus is never shuffled. For each block, repeated corpus scans refine a global histogram of each query's
    scores until its kth score is known. A final scan selects the candidates at or above that score.

    Ties are broken by ascending key. Rows with the query's own key are excluded, and a query with fewer than ``k``
    candidates returns them all. Rows with a null key, vector or element are ignored. Shorter vectors are zero-padded.
    Neither queries nor candidates are deduplicated. Empty input returns no rows. Raises ``OverflowError`` if scores
    could exceed 2^61.
    """
    if min(k, queries_per_block) < 1:
        raise ValueError("k and queries_per_block must be at least 1")
    spark = corpus.sparkSession
    output_path = new_scratch_path(spark, "top-k")
    with Scratch(spark, "top-k-work") as scratch:
        candidates = scratch.keep(_select_valid_vectors(corpus, key, vector))
        numbered = scratch.keep(
            with_row_number(
                _select_valid_vectors(queries, key, vector),
                ["id"],
                "number",
                keep=scratch.keep,
            )
        )
        query_count, max_query_norm = numbered.selectExpr(
            "count(*)", "max(norm)"
        ).first()
        [max_corpus_norm] = candidates.selectExpr("max(norm)").first()
        if not query_count or max_corpus_norm is None:
            return spark.createDataFrame([], RESULT_SCHEMA)
        # The product of the norms bounds every inner product (Cauchy-Schwarz); the margin covers rounding error.
        score_bound = int(max_query_norm * max_corpus_norm * (1 + 1e-6)) + 1
        if score_bound > _MAX_SCORE:
            raise OverflowError(
                "inner products of these vectors may not fit 64-bit integers"
            )

        for offset in range(0, query_count, queries_per_block):
            rows = numbered.filter(
                f"number > {offset} AND number <= {offset + queries_per_block}"
            ).toArrow()
            block = _QueryBlock(
                rows["id"].to_numpy(),
                _to_matrix(rows["vector"].combine_chunks()),
                score_bound,
            )
            _select_top_k(
                candidates, block, _find_kth_scores(candidates, block, k), k
            ).write.parquet(output_path, mode="append")
    return spark.read.schema(RESULT_SCHEMA).parquet(output_path)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of query vectors whose absolute scores are bounded by ``limit``."""

    ids: np.ndarray
    vectors: np.ndarray
    limit: int

    def scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted IDs and the score matrix, with one row per query, for each chunk of candidates.

        Scores are exact because partial sums are also bounded by ``limit``. Self-matches score below ``-limit``.
        """
        dtype = next(
            dtype
            for dtype, exact_limit in _EXACT_INTEGER_LIMITS.items()
            if self.limit < exact_limit
        )
        vectors = self.vectors.astype(dtype)
        chunk_size = max(1, _SCORE_BATCH_SIZE // len(self.ids))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size).sort_by("id")
                ids = chunk["id"].to_numpy()
                matrix = _to_matrix(chunk["vector"])
                shared_dims = min(matrix.shape[1], vectors.shape[1])
                scores = (
                    vectors[:, :shared_dims] @ matrix[:, :shared_dims].astype(dtype).T
                )
                self_matches = np.flatnonzero(
                    ids.take(ids.searchsorted(self.ids), mode="clip") == self.ids
                )
                scores[self_matches] = np.where(
                    self.ids[self_matches, None] == ids,
                    -self.limit - 1,
                    scores[self_matches],
                )
                yield ids, scores


def _find_kth_scores(candidates: DataFrame, block: _QueryBlock, k: int) -> np.ndarray:
    """Return each query's kth highest score, or the lowest possible score if it has fewer than ``k`` candidates."""
    lower_bounds = np.full(len(block.ids), -block.limit)
    bin_width = 2 * block.limit + 1
    while bin_width > 1:
        bin_width = -(-bin_width // _NUM_BINS)
        for query_idx, bin_idx in _find_kth_bins(
            candidates, block, lower_bounds, bin_width, k
        ):
            lower_bounds[query_idx] += bin_idx * bin_width
    return lower_bounds


def _find_kth_bins(
    candidates: DataFrame,
    block: _QueryBlock,
    lower_bounds: np.ndarray,
    bin_width: int,
    k: int,
) -> Sequence[tuple]:
    """Find the bin of each query's kth score. Bins start at ``lower_bounds`` and end with an overflow bin."""

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Scores below this partition's kth score are also below the global kth, so they can be pruned locally.
        counts = np.zeros((len(lower_bounds), _NUM_BINS + 1), np.int64)
        thresholds = lower_bounds
        for ids, scores in block.scores(batches):
            if thresholds is lower_bounds and len(ids) >= k:
                thresholds = np.maximum(
                    lower_bounds, np.partition(scores, -k)[:, -k].astype(np.int64)
                )
            query_idx, _, values = _filter_scores_by_threshold(scores, thresholds)
            np.add.at(
                counts,
                (
                    query_idx,
                    np.minimum(
                        (values - lower_bounds[query_idx]) // bin_width, _NUM_BINS
                    ),
                ),
                1,
            )
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (counts_above < k))
        yield pa.record_batch(
            {"query": query_idx, "bin": bins, "scores": counts[query_idx, bins]}
        )

    return (
        candidates.select("id", "vector")
        .mapInArrow(build_partial_histograms, "query bigint, bin bigint, scores bigint")
        .groupBy("query", "bin")
        .agg(*exprs("sum(scores) AS scores"))
        .selectExpr(
            "*", "sum(scores) OVER (PARTITION BY query ORDER BY bin DESC) AS reaching"
        )
        .filter(f"reaching >= {k}")
        .groupBy("query")
        .max("bin")
        .collect()
    )


def _select_top_k(
    candidates: DataFrame, block: _QueryBlock, kth_scores: np.ndarray, k: int
) -> DataFrame:
    """Rank the candidates above each query's kth score, plus enough ties to return up to ``k`` rows."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, scores in block.scores(batches):
            query_idx, candidate_idx, values = _filter_scores_by_threshold(
                scores, kth_scores
            )
            ties = np.flatnonzero(values == kth_scores[query_idx])
            excess_ties = ties[k:][query_idx[ties[k:]] == query_idx[ties[:-k]]]
            columns = [
                np.delete(column, excess_ties)
                for column in (
                    query_idx,
                    block.ids[query_idx],
                    ids[candidate_idx],
                    values,
                )
            ]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    rank_expr = (
        "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        candidates.select("id", "vector")
        .mapInArrow(
            filter_candidates,
            "query bigint, query_id bigint, vec_id bigint, score bigint",
        )
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
    )


def _filter_scores_by_threshold(
    scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and value of each score at or above its row's threshold, in row-major order."""
    flat_indices = np.flatnonzero(scores >= thresholds.astype(scores.dtype)[:, None])
    return *np.divmod(flat_indices, scores.shape[1]), scores.take(flat_indices).astype(
        np.int64
    )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed_df = df.selectExpr(
        f"bigint({quoted(key)}) AS id",
        f"CAST({quoted(vector)} AS array<bigint>) AS vector",
    )
    # A null element makes the norm null. explode() blocks filter pushdown, which would compute each vector twice.
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return typed_df.selectExpr("*", f"explode(array({norm_expr})) AS norm").filter(
        "id IS NOT NULL AND norm IS NOT NULL"
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
