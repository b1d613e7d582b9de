"""Convert raw documents to shuffled token IDs: filter, deduplicate, mix and tokenize.

    spark-submit corpus_pipeline.py <folder with documents.parquet and labels.parquet> <new output folder>

Every stage except the last returns rows from its input and preserves all columns, regardless of their names. Texts are
never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voyagemart import build_session
from voyagemart.llm.bpe import encode_texts
from voyagemart.llm.mixing import mix_sources
from voyagemart.llm.quality import evaluate_quality
from voyagemart.llm.queries import (
    load_multilingual_tokenizer,
    read_documents,
    read_training_labels,
)
from voyagemart.llm.simhash import drop_near_duplicates
from voyagemart.llm.toxicity import classify_toxicity, train_toxicity_model
from voyagemart.runtime.scratch import Scratch, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same verdict."""
    return (
        evaluate_quality(_wrap_documents(docs), carry=["document"])
        .filter("kept")
        .select("document.*")
    )


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, learned from the labelled rows in ``docs``.

    Null texts are treated as empty and duplicates get the same verdict. All rows are kept if either class has no labels.
    """
    labels = read_training_labels(spark, sf_dir)
    classified_df = classify_toxicity(
        _wrap_documents(docs),
        train_toxicity_model(docs, labels),
        labels,
        carry=["document"],
    )
    return classified_df.filter("NOT rejected").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents to match the target source weights. Copies keep the original document ID.

    A null source is treated as a separate source and null texts as empty. Duplicate rows are counted individually.
    """
    return mix_sources(_wrap_documents(docs), carry=["document"]).select("document.*")


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ID, language, source, ``token_ids`` and ``n_tokens``. Null and empty texts yield no tokens."""
    encoded_df = encode_texts(
        docs, load_multilingual_tokenizer(spark), carry=["doc_id", "lang", "source"]
    )
    return encoded_df.selectExpr("*", "bigint(size(token_ids)) AS n_tokens")


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_sound_texts),
    ("toxicity", drop_toxic_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_target_weights),
    ("encoding", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared folder."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Scratch(spark, "corpus") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir))


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and pack the full row into a struct so output columns cannot overwrite it."""
    return docs.selectExpr("struct(*) AS document", "doc_id", "text", "lang", "source")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled token ids."
    )
    parser.add_argument(
        "inputs", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs).write.parquet(arguments.output)
