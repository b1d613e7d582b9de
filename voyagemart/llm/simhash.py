"""Near-duplicate detection using SimHash fingerprints, Golay-code blocking keys and Hamming distance verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from voyagemart.functions.sql import exprs
from voyagemart.llm import golay
from voyagemart.llm.columns import (
    PassthroughColumns,
    pack_passthrough_columns,
    quoted,
    unpack_passthrough_columns,
)
from voyagemart.llm.components import connected_components
from voyagemart.llm.texts import chunk_text
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import Materializer, Scratch, materialize


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash configuration: ``shingle_words`` words per shingle, matching up to Hamming distance ``max_distance``.

    Buckets with more than ``bucket_rows`` fingerprints are split across tasks, which does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    bucket_rows: int = 50_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bucket_rows) < 1
            or not 0 <= self.max_distance <= golay.MAX_DISTANCE
        ):
            raise ValueError(
                f"sizes must be at least 1, and max_distance from 0 to {golay.MAX_DISTANCE}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed integer: each bit is set if it is set in over half the XXH64 shingle hashes.

        ASCII letters are lowercased, and words are split on ASCII whitespace. Text shorter than a shingle is hashed
        as a single shingle, and text with no words returns 0.
        """
        bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
        for chunk in chunk_text(text):
            words += chunk.lower().split()
            shingles = map(
                b" ".join, zip(*(words[shift:] for shift in range(self.shingle_words)))
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(hashes)
            del words[: len(hashes)]
        if words and not num_shingles:
            return (
                np.uint64(xxh64_intdigest(b" ".join(words), self.seed))
                .view(np.int64)
                .item()
            )
        return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    carry: PassthroughColumns = None,
) -> DataFrame:
    """Return each row's ``key`` (or the ``carry`` columns) with its ``fingerprint`` and ``component_id``.

    The component id is the smallest key in the row's connected component, including its own. Fingerprints are
    deduplicated before matching, and no matches are missed.

    Null text is treated as empty, and all texts without words share fingerprint 0. Duplicate rows are preserved. The
    component id is null only if every key in the component is null. Empty input returns no rows.
    """
    fingerprints = materialize(
        _compute_fingerprints(
            docs,
            settings,
            text,
            pack_passthrough_columns(docs, carry or [key]),
            f"{quoted(key)} AS key",
        )
    )
    with Scratch(docs.sparkSession, "simhash") as scratch:
        clusters = scratch.keep(
            _cluster_fingerprints(fingerprints, settings, scratch.keep)
        )
        component_ids = clusters.groupBy("root").agg(*exprs("min(key) AS component_id"))
        assignments = materialize(
            null_safe_join(clusters, component_ids, ["root"]).select(
                "fingerprint", "component_id"
            )
        )
    return unpack_passthrough_columns(
        null_safe_join(fingerprints, assignments, ["fingerprint"]),
        "fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest key, unchanged, from each ``find_near_duplicate_groups`` group.

    Null keys sort first. Ties on the key are broken by a hash of the text, and only one copy of a duplicate row
    is kept.
    """
    row_key_expr = (
        f"named_struct('id', {quoted(key)}, 'text', xxhash64({quoted(text)}))"
    )
    with Scratch(docs.sparkSession, "simhash") as scratch:
        clusters = _cluster_fingerprints(
            _compute_fingerprints(docs, settings, text, f"{row_key_expr} AS key"),
            settings,
            scratch.keep,
        )
        retained_keys = materialize(
            clusters.groupBy("root")
            .agg(*exprs("to_json(min(key)) AS key"))
            .select("key")
        )
    # Use a string key so that the window and the join share a single shuffle.
    rows = docs.selectExpr(
        pack_passthrough_columns(docs), f"to_json({row_key_expr}) AS key"
    )
    deduplicated = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY key) AS repeat"
    ).filter("repeat = 1")
    return unpack_passthrough_columns(
        deduplicated.join(retained_keys, "key", "left_semi")
    )


def build_similarity_edges(
    fingerprints: DataFrame, settings: SimHashSettings, materializer: Materializer
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints that give the same components as all matching pairs.

    Each blocking key yields fewer edges than it has fingerprints. Hot keys are salted into sub-buckets, and each pair
    of sub-buckets is compared in its own tile.
    """

    def add_blocking_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keyed = golay.generate_blocking_keys(
                batch["fingerprint"].to_numpy(), settings.max_distance
            )
            yield pa.record_batch(list(keyed), ["bucket", "fingerprint"])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_ids, tile_fingerprints in _iter_complete_tiles(batches):
            yield pa.record_batch(
                list(
                    _find_spanning_edges(
                        tile_ids, tile_fingerprints, settings.max_distance
                    )
                ),
                ["a", "b"],
            )

    keyed = fingerprints.select("fingerprint").mapInArrow(
        add_blocking_keys, "bucket bigint, fingerprint bigint"
    )
    salt_counts = keyed.groupBy("bucket").agg(
        *exprs(f"ceil(count(*) / {settings.bucket_rows}) AS parts")
    )
    tile_id_lambda = "other -> least(part, other) * parts + greatest(part, other)"
    tile_ids_expr = f"IF(parts IS NULL, array(0L), transform(array_remove(sequence(0, parts - 1), part), {tile_id_lambda}))"
    return (
        keyed.join(materializer(salt_counts.filter("parts > 1")), "bucket", "left")
        .selectExpr("*", "pmod(xxhash64(fingerprint), parts) AS part")
        .selectExpr("bucket", f"explode({tile_ids_expr}) AS tile", "fingerprint")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings, text: str, *columns: str
) -> DataFrame:
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [settings.fingerprint(value.as_py() or b"") for value in texts], pa.int64()
        )

    return docs.select(
        *exprs(*columns),
        fingerprint(F.expr(f"binary({quoted(text)})")).alias("fingerprint"),
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings, materializer: Materializer
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``key`` and the ``root`` fingerprint of its component."""
    distinct = materializer(
        fingerprints.groupBy("fingerprint").agg(*exprs("min(key) AS key"))
    )
    # Repartition first: each fingerprint fans out to about 30 rows, which the planner cannot infer from file sizes.
    repartitioned = distinct.repartition(
        int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "fingerprint",
    )
    roots = connected_components(
        build_similarity_edges(repartitioned, settings, materializer), materializer
    )
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.selectExpr(
        "fingerprint", "key", "coalesce(root, fingerprint) AS root"
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted (bucket, tile, fingerprint) rows into tile id and fingerprint arrays without splitting a tile."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        tile_ids = np.diff(buffer[:2], prepend=-1).any(axis=0).cumsum()
        last_tile_start = tile_ids.searchsorted(tile_ids.max(initial=0))
        yield tile_ids[:last_tile_start], buffer[2, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield np.zeros_like(buffer[2]), buffer[2]


def _find_spanning_edges(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges linking each fingerprint to the smallest one reachable through matching pairs within tiles.

    A matching pair must agree on at least one of ``max_distance + 1`` disjoint bit masks, so only those are compared.
    """
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    for bit_offset in range(max_distance + 1):
        masked = bits & np.uint64(
            sum(1 << bit for bit in range(bit_offset, 64, max_distance + 1))
        )
        order = np.lexsort((masked, tile_ids))
        sorted_bits = bits[order]
        sorted_nodes = nodes[order]
        same_group_as_next = np.append(
            (np.diff(tile_ids[order]) == 0) & (np.diff(masked[order]) == 0), False
        )
        left = right = np.flatnonzero(same_group_as_next)
        while len(left):
            right = right + 1
            is_match = (
                np.bitwise_count(sorted_bits[left] ^ sorted_bits[right]) <= max_distance
            )
            _union_sets(
                roots, sorted_nodes[left[is_match]], sorted_nodes[right[is_match]]
            )
            has_next = same_group_as_next[right]
            left, right = left[has_next], right[has_next]
    non_root = roots != np.arange(len(roots))
    return distinct[non_root], distinct[roots[non_root]]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every node points to the smallest in its set."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
