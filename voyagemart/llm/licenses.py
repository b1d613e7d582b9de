"""License detection using MinHash LSH over sliding windows and exact containment checks, with Spark built-ins only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagemart.functions.sql import exprs, create_labels_df, literal
from voyagemart.llm.columns import quoted, sanitize_text
from voyagemart.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from voyagemart.runtime.scratch import materialize

# All broadcast data derives from the templates, so limiting their total length bounds the broadcast size.
MAX_TEMPLATE_CHARACTERS = 2_000_000
# Matches are compared within chunks of this many words to avoid quadratic work on texts with many notices.
_CHUNK_SIZE = 256


@dataclass(frozen=True)
class LicenseScanSettings:
    """Scan settings. A template matches when a window has at least a ``containment`` fraction of its distinct shingles.

    A shingle has ``shingle_words`` words, or all words of a shorter template. LSH bands of ``band_rows`` MinHash values
    are added until the false negative probability is at most ``miss_probability``.
    """

    shingle_words: int = 5
    containment: float = 0.8
    band_rows: int = 2
    miss_probability: float = 1e-4

    def __post_init__(self):
        if not (0 < self.containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "containment and miss_probability must lie between 0 and 1"
            )

    def bands(self, min_similarity: float) -> int:
        """Return the number of bands needed to detect matches with Jaccard similarity of ``min_similarity`` or more."""
        collision_probability = min_similarity**self.band_rows
        return (
            math.ceil(
                math.log(self.miss_probability) / math.log1p(-collision_probability)
            )
            if collision_probability < 1
            else 1
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    settings: LicenseScanSettings = LicenseScanSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return a row per ``key`` and ``license`` found, with ``terms``, ``containment``, ``first_word``, ``last_word``.

    Words are case-insensitive runs of letters and digits, with 1-based positions. A template's stride is the smallest
    power of two above its shingle count. Windows are two strides long and one stride apart, so any passage of up to one
    stride fits entirely in some window. Window signatures exclude shingles found in no template of that stride: these
    cannot contribute to containment, and dropping them empties most windows and raises the LSH collision probability
    of the rest.

    A match spans a single notice, even if its shingles repeat within the window. Overlapping matches are ranked by
    shared shingle count, then containment, and ties are all kept. Each license is reported at its best remaining match,
    with ties going to the earliest. Null texts, empty texts and empty input produce no rows. Duplicate rows count once,
    and rows with the same key, including null, are reported together.
    """
    if (
        not templates
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"give at least one template, and at most {MAX_TEMPLATE_CHARACTERS} characters of them"
        )
    catalogue = materialize(
        _build_template_catalogue(docs.sparkSession, templates, settings)
    )
    band_keys = f"explode({_hash_lsh_bands(_compute_bands_by_stride(catalogue, settings), settings.band_rows)}) AS band"
    tokenized_df = docs.selectExpr(
        f"{quoted(key)} AS key",
        f"xxhash64({quoted(text)}) AS digest",
        f"{_tokenize_words(sanitize_text(text))} AS words",
    )

    lsh_index = catalogue.selectExpr("template", "stride", band_keys)
    template_lookup = catalogue.selectExpr(
        "template", "license", "terms", "width", "needed", "shingles AS wanted"
    )
    verified_windows = (
        _find_candidate_windows(tokenized_df, catalogue)
        .selectExpr("key", "digest", "stride", "window", "hits", band_keys)
        .join(F.broadcast(lsh_index), ["stride", "band"])
        .drop("band")
        .distinct()
        .join(F.broadcast(template_lookup), "template")
        .selectExpr("*", "array_intersect(hits.shingle, wanted) AS common")
        .filter("size(common) >= needed")
    )
    matches = _find_matching_spans(verified_windows).selectExpr(
        "key",
        "digest",
        "license",
        "terms",
        "size(common) AS shared",
        "size(common) / size(wanted) AS containment",
        "fit",
        "first_at + 1 AS first_word",
        "last_at + width AS last_word",
    )
    return _select_best_matches(matches).withColumnRenamed("key", key)


def _tokenize_words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}]+', 0)"


def _build_template_catalogue(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    settings: LicenseScanSettings,
) -> DataFrame:
    """Return each template that has words, with its ``shingles``, ``width``, match threshold ``needed`` and stride."""
    template_rows = [
        (str(template_id), *template) for template_id, template in enumerate(templates)
    ]
    shingles = "transform(sequence(1, size(words) - width + 1), at -> concat_ws(' ', slice(words, at, width)))"
    return (
        create_labels_df(spark, ["template", *LicenseTemplate._fields], template_rows)
        .selectExpr("* EXCEPT (text)", f"{_tokenize_words('text')} AS words")
        .filter("size(words) > 0")
        .selectExpr("*", f"least(size(words), {settings.shingle_words}) AS width")
        .selectExpr(
            "* EXCEPT (words)",
            f"array_distinct({shingles}) AS shingles",
            "shiftleft(1, length(bin(size(words) - width + 1))) AS stride",
        )
        .selectExpr(
            "*", f"int(ceil(size(shingles) * {settings.containment:.12f}BD)) AS needed"
        )
    )


def _compute_bands_by_stride(
    catalogue: DataFrame, settings: LicenseScanSettings
) -> dict[int, int]:
    """Compute each stride's band count for the worst case: a minimal match among other templates' shingles."""
    shingle_counts = (
        catalogue.selectExpr("stride", "explode(shingles)")
        .distinct()
        .groupBy("stride")
        .count()
    )
    max_union_size = "least(2 * stride + size(shingles) - needed, count)"
    min_similarities = (
        catalogue.join(shingle_counts, "stride")
        .groupBy("stride")
        .agg(*exprs(f"min(needed / {max_union_size})"))
    )
    return {
        stride: settings.bands(similarity)
        for stride, similarity in min_similarities.collect()
    }


def _hash_lsh_bands(bands_by_stride: dict[int, int], rows_per_band: int) -> str:
    """Return SQL that hashes each band of the MinHash signature of ``shingles``."""
    map_entries = ", ".join(
        f"{stride}, {num_bands}" for stride, num_bands in bands_by_stride.items()
    )
    num_bands_expr = f"CAST(map({map_entries}) AS map<int, int>)[stride]"
    minhashes = (
        f"array_min(transform(shingles, shingle -> xxhash64(band, {row}, shingle)))"
        for row in range(rows_per_band)
    )
    return f"transform(sequence(1, {num_bands_expr}), band -> xxhash64({', '.join(minhashes)}))"


def _find_candidate_windows(tokenized_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return windows with enough template shingles to match, with distinct ``shingles`` and positional ``hits``."""
    template_shingles = catalogue.selectExpr(
        "stride", "width", "explode(shingles) AS shingle"
    ).distinct()
    min_thresholds = catalogue.groupBy("stride").agg(*exprs("min(needed) AS fewest"))
    template_words = template_shingles.selectExpr(
        "width", "explode(split(shingle, ' ')) AS word"
    )
    widths, vocabulary = template_words.selectExpr(
        "collect_set(width)", "collect_set(word)"
    ).first()
    if not vocabulary:
        raise ValueError("no template has a word")

    # Only build shingles at positions whose leading words are all in the template vocabulary.
    vocabulary_mask = f"transform(words, word -> word IN ({', '.join(map(literal, vocabulary))})) AS familiar"
    prefix_filter = " AND ".join(
        f"get(familiar, at + {offset})" for offset in range(min(widths))
    )
    candidate_positions = f"filter(sequence(0, size(familiar)), at -> {prefix_filter})"
    word_slices = f"inline(transform({candidate_positions}, at -> named_struct('at', at, 'run', slice(words, at + 1, {max(widths)}))))"
    return (
        tokenized_df.selectExpr("*", vocabulary_mask)
        .selectExpr("key", "digest", word_slices)
        .selectExpr("*", f"explode(array({', '.join(map(str, widths))})) AS width")
        .selectExpr(
            "key",
            "digest",
            "at",
            "width",
            "concat_ws(' ', slice(run, 1, width)) AS shingle",
        )
        .join(F.broadcast(template_shingles), ["shingle", "width"])
        .selectExpr(
            "*",
            "explode(sequence(greatest(at div stride - 1, 0), at div stride)) AS window",
        )
        .groupBy("key", "digest", "stride", "window")
        .agg(*exprs("collect_set(struct(at, shingle)) AS hits"))
        .selectExpr("*", "array_distinct(hits.shingle) AS shingles")
        .join(F.broadcast(min_thresholds), "stride")
        .filter("size(shingles) >= fewest")
    )


def _find_matching_spans(windows: DataFrame) -> DataFrame:
    """Find the spans of ``hits`` (``first_at`` to ``last_at``) covering all ``common`` shingles with the best ``fit``.

    Two notices in one window may share shingles, so spanning every occurrence would merge them into one match. A span
    must reach the first occurrence of every shingle, and the next occurrence of each one seen before its start. Spans
    are ranked by how early in the template they begin, then by shortest length.
    """
    template_hits = "filter(hits, hit -> array_contains(common, hit.shingle))"
    is_first = "NOT get(own, i - 1).rank <=> hit.rank AS is_first"
    next_occurrence = (
        "IF(get(own, i + 1).rank = hit.rank, get(own, i + 1).at, NULL) AS again"
    )
    span_end = "array_max(transform(places, hit -> IF(hit.at < start.at, hit.again, IF(hit.is_first, hit.at, NULL))))"
    derived_columns = {
        "own": f"sort_array(transform({template_hits}, hit -> struct(array_position(wanted, hit.shingle) AS rank, hit.at)))",
        "places": f"transform(own, (hit, i) -> struct(hit.rank, hit.at, {is_first}, {next_occurrence}))",
        "starts": "filter(places, start -> NOT exists(places, hit -> hit.again IS NULL AND hit.at < start.at))",
        "runs": f"transform(starts, start -> struct(start.rank, start.at AS first_at, {span_end} AS last_at))",
        "fits": "transform(runs, run -> struct(-run.rank AS opening, run.first_at - run.last_at AS brevity))",
    }
    for name, expr in derived_columns.items():
        windows = windows.selectExpr("*", f"{expr} AS {name}")
    best_spans = "filter(runs, (run, i) -> fits[i] = array_max(fits))"
    return windows.selectExpr("*", "array_max(fits) AS fit", f"inline({best_spans})")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the best match per document and license, excluding matches overlapped by a higher-scoring one."""
    # A window that truncates a notice may complete it from the next one. Suppress these in favour of the full notice first.
    notices = _suppress_weaker_overlaps(matches, "shared, containment, fit", "license")
    ranking_fields = (
        "shared, containment, -first_word AS earliness, first_word, last_word, terms"
    )
    return (
        _suppress_weaker_overlaps(notices, "shared, containment")
        .groupBy("key", "license")
        .agg(*exprs(f"max(struct({ranking_fields})) AS best"))
        .select(
            "key",
            "license",
            "best.terms",
            "best.containment",
            "best.first_word",
            "best.last_word",
        )
    )


def _suppress_weaker_overlaps(
    matches: DataFrame, score_fields: str, *group_columns: str
) -> DataFrame:
    """Deduplicate matches and drop any overlapped by a higher-scoring one with the same text and ``group_columns``."""
    is_suppressed = """exists(found, other -> other.first_word <= this.last_word AND this.first_word <= other.last_word
        AND other.strength > this.strength)"""
    chunk_ids = f"explode(sequence(first_word div {_CHUNK_SIZE}, last_word div {_CHUNK_SIZE})) AS stretch"
    return (
        matches.selectExpr("*", f"struct({score_fields}) AS strength", chunk_ids)
        .groupBy("key", "digest", "stretch", *group_columns)
        .agg(F.collect_set(F.struct(*matches.columns, "strength")).alias("found"))
        .selectExpr(
            f"inline(transform(found, this -> named_struct('match', this, 'beaten', {is_suppressed})))"
        )
        .select("match.*", "beaten")
        .groupBy(*matches.columns)
        .agg(*exprs("any(beaten) AS beaten"))
        .filter("NOT beaten")
        .drop("beaten")
    )
