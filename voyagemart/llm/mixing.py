"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs, literal
from voyagemart.llm.columns import (
    PassthroughColumns,
    pack_passthrough_columns,
    quoted,
    hash_to_unit_interval,
    unpack_passthrough_columns,
)
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import materialize

_PARTITION_BYTES = 128 << 20
_COPIES_PER_RUN = 64


@dataclass(frozen=True)
class MixtureSettings:
    """Configuration for ``mix_sources``. Document size is the UTF-8 byte length plus one for a terminator.

    ``weights`` maps each source to its relative weight; unlisted sources get zero. If omitted, weights default to
    ``size ** exponent``: 1 preserves the corpus proportions, and 0 weights all sources equally. ``epochs`` is the
    target output size as a multiple of the corpus size.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not all(
            0 <= value < math.inf
            for value in (self.epochs, self.exponent, *(self.weights or {}).values())
        ):
            raise ValueError(
                "weights, exponent and epochs must be finite and not negative"
            )


def mix_sources(
    docs: DataFrame,
    settings: MixtureSettings = MixtureSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    carry: PassthroughColumns = None,
) -> DataFrame:
    """Resample documents to the target weights, returning one row per copy, globally sorted by ``shuffle_key``.

    Adds ``rate`` (the source's sampling rate), ``copies`` (a Poisson sample with that mean, derived from a hash of the
    seed, key and text) and ``copy`` (a 1-based index). Rows and their order are independent of partitioning and retries.

    A null source is treated as a separate source, and null text as empty. Duplicate rows are each counted and get the
    same number of copies. The weight of sources with no documents is redistributed to the others. Returns no rows if
    the input is empty or no weight is positive.
    """
    rows = docs.selectExpr(
        pack_passthrough_columns(docs, carry),
        f"CAST({quoted(source)} AS string) AS source",
        f"coalesce(octet_length({quoted(text)}), 0) + 1L AS size",
        f"xxhash64({settings.seed}L, {quoted(key)}, coalesce({quoted(text)}, '')) AS draw",
    )
    source_sizes = rows.groupBy("source").agg(*exprs("sum(size) AS size"))
    sources = materialize(
        source_sizes.selectExpr("*", f"{_source_weight_expr(settings)} AS weight")
    )
    corpus_size, total_weight, max_weight_per_byte = sources.selectExpr(
        "sum(size)", "sum(weight)", "max(weight / size)"
    ).first()
    mixture_size = settings.epochs * (corpus_size or 0)
    size_per_weight = mixture_size / total_weight if total_weight else 0.0
    rates = sources.selectExpr("source", f"weight / size * {size_per_weight}D AS rate")

    # Sample inside a generator so the optimiser does not re-evaluate the expression in later projections.
    copies_expr = poisson_quantile(hash_to_unit_interval("draw"), "rate")
    sampled = _explode_values(
        null_safe_join(rows, rates, ["source"]).drop("source", "size"),
        f"array({copies_expr})",
        "copies",
    )
    runs = _explode_values(
        sampled, f"IF(copies > 0, sequence(1, copies, {_COPIES_PER_RUN}), NULL)", "run"
    )
    min_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, math.ceil(mixture_size / _PARTITION_BYTES))
    if (max_weight_per_byte or 0) * size_per_weight > _COPIES_PER_RUN:
        # Avoid skew: the few tasks reading a small, heavily upsampled source would otherwise write all its copies.
        runs = runs.repartition(num_partitions, "draw", "run")

    copies = _explode_values(
        runs, f"sequence(run, least(copies, run + {_COPIES_PER_RUN - 1}))", "copy"
    )
    keyed = copies.selectExpr(
        "*", "shiftrightunsigned(xxhash64(draw, copy), 1) AS shuffle_key"
    )
    # Keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    [partition_id] = exprs(
        f"CAST(least(shuffle_key div {((1 << 63) - 1) // num_partitions}, {num_partitions - 1}) AS int)"
    )
    mixed = unpack_passthrough_columns(keyed, "rate", "copies", "copy", "shuffle_key")
    return mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(probability: str, mean: str) -> str:
    """Build a SQL expression for the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The truncated tail mass is negligible at
    double precision.
    """
    return f"""IF({mean} > 0, aggregate(
        sequence(1, CAST({mean} + 9 * sqrt({mean}) + 16 AS int)),
        named_struct('count', 0, 'log_term', -{mean}, 'mass', exp(-{mean})),
        (below, k) -> IF(below.mass > {probability}, below, named_struct(
            'count', k,
            'log_term', below.log_term + ln({mean} / k),
            'mass', below.mass + exp(below.log_term + ln({mean} / k)))),
        found -> found.count), 0)"""


def _explode_values(df: DataFrame, array_expr: str, alias: str) -> DataFrame:
    # Move the struct last: when Spark 4.1 prunes its fields below a generator, it misplaces the columns after it.
    return df.selectExpr("* EXCEPT (carried)", "carried").selectExpr(
        "*", f"explode({array_expr}) AS {alias}"
    )


def _source_weight_expr(settings: MixtureSettings) -> str:
    if settings.weights is None:
        return f"pow(size, {settings.exponent}D)"
    cases = [
        f"WHEN source <=> {literal(name)} THEN {float(weight)}D"
        for name, weight in settings.weights.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 0D END" if cases else "0D"
