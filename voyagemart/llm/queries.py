"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagemart.llm.bpe import Tokenizer, split_into_blocks, read_ranks, token_ids
from voyagemart.llm.language import identify_languages, train_language_model
from voyagemart.llm.licenses import scan_licenses
from voyagemart.llm.mixing import mix_sources
from voyagemart.llm.quality import evaluate_quality
from voyagemart.llm.sharding import assign_shards
from voyagemart.llm.simhash import find_near_duplicate_groups
from voyagemart.llm.topk import quantize_vector, top_k
from voyagemart.llm.toxicity import classify_toxicity, train_toxicity_model
from voyagemart.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from voyagemart.runtime.files import HadoopFileSystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Hold out 20% of the documents from classifier training for evaluation.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 <=> 0"

NUM_SHARDS = 40
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for CPU-intensive text processing.

    A single small file usually has one row group and would run as one task, so it is repartitioned across all cores.
    """
    docs = read_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    if (
        len(files) == 1
        and HadoopFileSystem(spark, data_dir).size(f"{data_dir}/documents.parquet")
        <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_PREDICATE}")


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from a directory on the submitting machine (default: ``TOKENIZER_DIR``)."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Tokenizer(read_ranks(spark, f"file://{path.absolute()}"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at 0.5 and at the per-language threshold."""
    docs = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    return classify_toxicity(
        docs, train_toxicity_model(docs, labels), labels, carry=["doc_id"]
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "threshold",
        "rejected",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a size-balanced shard, with a checksum of its text after the shuffle."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, carry=["doc_id", "text"]
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to models trained on the rule-labelled URLs."""
    return filter_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, carry=["page_id"]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and cosine similarity. ``rejected`` flags low-confidence matches."""
    docs = read_documents(spark, data_dir)
    training_predicate = f"lang IS NOT NULL AND NOT {HOLDOUT_PREDICATE}"
    return identify_languages(
        docs,
        train_language_model(docs.filter(training_predicate)),
        trusted=training_predicate,
        carry=["doc_id"],
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "nearest AS lang_pred",
        "similarity AS score",
        "rejected",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by inner product, with vectors quantized to 1/256 steps."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_vector('embedding', 256)} AS vector"
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = load_multilingual_tokenizer(spark)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batch_ids: pa.Array) -> pa.Array:
        token_counts = pc.list_value_length(batch_ids)
        id_digests = []
        decoded_digests = []
        for ids in split_into_blocks(batch_ids, token_counts, 1 << 20):
            joined_ids = pc.binary_join(
                pa.concat_arrays([ids]).cast(pa.list_(pa.string())), ","
            )
            id_digests += (
                sha256(value.as_buffer()).hexdigest() for value in joined_ids
            )
            decoded_digests += (
                sha256(value.as_buffer()).hexdigest() for value in tokenizer.decode(ids)
            )
        columns = [
            token_counts.cast(pa.int64()),
            pa.array(id_digests, pa.string()),
            pa.array(decoded_digests, pa.string()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    # Nest the UDF calls so both run in one Python worker and the token ids are never sent to the JVM.
    digests_col = compute_digests(token_ids("text", tokenizer)).alias("digests")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", digests_col)
        .select("doc_id", "digests.*")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes the quality filter for its language and source."""
    statistic_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = evaluate_quality(read_documents(spark, data_dir), carry=["doc_id"])
    return scored.select(
        "doc_id", *statistic_columns, "base_failed", "kept", "distance"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and matched license notice. Documents with no match get one row with nulls."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id").join(scan_licenses(docs), "doc_id", "left")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
