"""Split an ordered corpus into contiguous shards of roughly equal byte size, using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.sql import exprs
from voyagemart.llm.columns import (
    PassthroughColumns,
    pack_passthrough_columns,
    quoted,
    unpack_passthrough_columns,
)
from voyagemart.runtime.scratch import materialize


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    order: Sequence[str] = ("doc_id",),
    text: str = "text",
    record_overhead: int = 16,
    carry: PassthroughColumns = None,
) -> DataFrame:
    """Add each row's ``size``, 0-based ``shard`` and ``slot`` (its consecutive 0-based position in the shard).

    Rows are sorted by ``order`` and sized as their UTF-8 text length plus ``record_overhead``. The cumulative byte range
    is split into ``num_shards`` equal parts, and each row is assigned by its midpoint. A shard therefore deviates from
    the target size by at most the largest row, and may be empty if there are fewer rows than shards or a row is larger
    than a shard. Texts are shuffled once; boundaries are computed from sizes alone. End ``order`` with a unique column
    so that large groups of duplicates are split across tasks.

    Null text counts as zero bytes, and nulls in ``order`` sort first. Ties are broken by a hash of the text, and
    duplicate rows get adjacent positions. Identical texts get no other special handling. Empty input returns no rows.
    """
    if num_shards < 1 or record_overhead < 1:
        raise ValueError("shards and record_overhead must be at least 1")
    sort_keys = [f"key_{index}" for index in range(len(order) + 1)]
    sort_exprs = [*map(quoted, order), f"xxhash64({quoted(text)})"]
    rows = docs.selectExpr(
        pack_passthrough_columns(docs, carry),
        f"coalesce(octet_length({quoted(text)}), 0) + {record_overhead}L AS size",
        *(f"{expr} AS {key}" for expr, key in zip(sort_exprs, sort_keys)),
    )
    # Materialize so that the sampled range partition boundaries stay fixed across task retries.
    partitioned = materialize(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "carried",
            "size",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    # Safe to broadcast: there are fewer ranges than partitions plus shards.
    shard_ranges = F.broadcast(
        materialize(_compute_shard_ranges(partitioned.drop("carried"), num_shards))
    )
    assigned = partitioned.join(
        shard_ranges,
        F.expr("part = stretch_part AND place BETWEEN first_place AND last_place"),
    )
    return unpack_passthrough_columns(
        assigned.selectExpr("*", "first_slot + place - first_place AS slot"),
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet partitioned by ``shard``, without a shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_shard_ranges(row_sizes: DataFrame, num_shards: int) -> DataFrame:
    """Return the row id range and starting slot for each (partition, shard) pair."""
    partition_sizes = row_sizes.groupBy("part").agg(*exprs("sum(size) AS bytes"))
    # These unpartitioned windows and the broadcast below only handle one row per partition.
    offsets = partition_sizes.selectExpr(
        "part",
        "sum(bytes) OVER (ORDER BY part) - bytes AS bytes_before",
        "sum(bytes) OVER () AS all_bytes",
    )
    end_offset_expr = "bytes_before + sum(size) OVER (PARTITION BY part ORDER BY place ROWS UNBOUNDED PRECEDING)"
    shard_expr = f"CAST(CAST(2 * ({end_offset_expr}) - size AS decimal(20, 0)) * {num_shards} div (2 * all_bytes) AS int) AS shard"
    return (
        row_sizes.join(F.broadcast(offsets), "part")
        .selectExpr("part AS stretch_part", "place", shard_expr)
        .groupBy("stretch_part", "shard")
        .agg(
            *exprs(
                "min(place) AS first_place",
                "max(place) AS last_place",
                "count(*) AS places",
            )
        )
        .selectExpr(
            "*",
            "sum(places) OVER (PARTITION BY shard ORDER BY stretch_part) - places AS first_slot",
        )
    )
