"""Many-to-one joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.sql import exprs

_BITMAP_WORDS = 1 << 20


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality on the ``on`` columns.

    Duplicate keys in ``lookup_df`` fan out the matching rows. Spark broadcasts it if it is small enough.
    Otherwise the null-safe comparison forces a dedicated shuffle on both sides, even directly after
    a ``groupBy`` on the same columns, which adaptive query execution (AQE) needs to split a skewed key.
    """
    aliases = {column: f"_entry_{column}" for column in on}
    join_condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def prefilter_by_bitmap(
    df: DataFrame, key: str, filter_df: DataFrame, filter_key: str
) -> DataFrame:
    """Keep rows whose integer ``key`` is in ``filter_df`` without shuffling ``df``. False positives are possible.

    The filter keys are packed into a fixed-size bitmap, which is broadcast. Keys within 67 million of each
    other never collide, but with far more keys than that, few rows are pruned.
    """

    def word_index_sql(value: str) -> str:
        return f"({value}) >> 6 & {_BITMAP_WORDS - 1}"

    def bit_mask_sql(value: str) -> str:
        return f"(1L << int(({value}) & 63))"

    bitmap = filter_df.groupBy(*exprs(f"{word_index_sql(filter_key)} AS _word")).agg(
        *exprs(f"bit_or({bit_mask_sql(filter_key)}) AS _bits")
    )
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"_word = ({word_index_sql(key)}) AND _bits & {bit_mask_sql(key)} != 0"),
        "left_semi",
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, num_buckets: int = 500
) -> DataFrame:
    """Inner-join ``df`` to ``lookup_df`` on an integer ``key``, salting the hot keys.

    AQE splits a partition only once it reaches hundreds of megabytes, which is too late when rows
    are narrow and the downstream work is expensive. One pass over the key column finds the keys with
    at least ``2 / num_buckets`` of the rows, and only their lookup rows are replicated.
    """
    top_keys, row_count = df.selectExpr(
        f"approx_top_k({key}, {num_buckets // 2}, {num_buckets * 8})", "count(*)"
    ).first()
    salt_counts = {
        value: count * num_buckets // row_count
        for value, count in top_keys
        if value is not None
    }
    hot_key_cases = " ".join(
        f"WHEN {value} THEN {salt_count}"
        for value, salt_count in salt_counts.items()
        if salt_count > 1
    )
    if not hot_key_cases:
        return df.join(lookup_df, key)
    salt_count_sql = f"CASE {key} {hot_key_cases} ELSE 1 END"
    # Hashing the partition id distributes identical rows. Unlike a random salt, it is stable across task retries.
    salted_df = df.selectExpr(
        "*", f"pmod(hash(spark_partition_id(), *), {salt_count_sql}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_sql} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")
