"""Size-limited stratified sampling of labelled texts for classifier training."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.sql import exprs
from voyagemart.llm.columns import hash_to_unit_interval
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import Scratch

# Sample on the hash and byte length of ``text``, so only the selected texts are shuffled or collected.
TEXT_SUMMARY_EXPRS = ("xxhash64(text) AS digest", "octet_length(text) AS size")


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of texts and total UTF-8 bytes in a sample."""

    texts: int
    text_bytes: int


def sample_labelled_texts(
    candidates: DataFrame, texts: DataFrame, limits: SampleLimits
) -> Iterator[tuple[str, object]]:
    """Yield a sample of untruncated ``(text, label)`` pairs within ``limits``, independent of partitioning.

    ``candidates`` has the ``TEXT_SUMMARY_EXPRS`` columns and ``label`` of each eligible text, and ``texts`` supplies the
    content in its ``text`` column. Candidates are deduplicated. The budget is split evenly across labels, and any quota
    unused by a rare label goes to the others. Each text is released from memory after it is last yielded.
    """
    spark = candidates.sparkSession
    with Scratch(spark, "sample") as scratch:
        deduplicated = scratch.keep(
            candidates.select("digest", "size", "label").distinct()
        )
        budget_ratio_expr = f"greatest(count(*) / {limits.texts}, sum(size) / {limits.text_bytes}) AS fill"
        ranked_candidates = (
            null_safe_join(
                deduplicated,
                scratch.keep(
                    deduplicated.groupBy("label").agg(*exprs(budget_ratio_expr))
                ),
                ["label"],
            )
            .selectExpr(
                f"{hash_to_unit_interval('digest')} * fill AS turn",
                "digest",
                "label",
                "size",
            )
            .filter("turn <= 1")
            .orderBy("turn", "digest", "label")
            .take(limits.texts)
        )

    selected, remaining_bytes = [], limits.text_bytes
    for _, digest, label, size in ranked_candidates:
        if size <= remaining_bytes:
            selected.append((digest, label))
            remaining_bytes -= size
    if not selected:
        return

    digests = spark.createDataFrame(
        pa.table({"digest": [digest for digest, _ in selected]})
    )
    selected_texts = texts.selectExpr("xxhash64(text) AS digest", "text").join(
        F.broadcast(digests), "digest", "left_semi"
    )
    text_by_digest = dict(selected_texts.distinct().collect())
    ref_counts = Counter(digest for digest, _ in selected)
    for digest, label in selected:
        ref_counts[digest] -= 1
        yield (
            text_by_digest[digest] if ref_counts[digest] else text_by_digest.pop(digest)
        ), label
