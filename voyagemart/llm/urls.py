"""URL filtering by host rules and by a ratio of character language models, with built-in functions only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.sql import exprs, literal
from voyagemart.llm.columns import (
    PassthroughColumns,
    pack_passthrough_columns,
    sanitize_text,
    unpack_passthrough_columns,
)
from voyagemart.operators.joins import null_safe_join
from voyagemart.runtime.scratch import Scratch, materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# The models read ASCII 32 to 127. A space marks both ends of a URL, and 127 stands for any other character.
_FIRST_SYMBOL, _SYMBOLS = 32, 96
# One ruled URL in this many calibrates the models instead of being counted into them.
_NUM_FOLDS = 5
_MIN_VARIANCE = 1e-4
_EXPLODE_CONTEXTS_EXPR = "explode(transform(sequence(0, length(history)), size -> right(history, size))) AS context"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host``, given in lower case, and its subdomains, if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"a rule's verdict is one of {VERDICTS}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class UrlModelSettings:
    """Two Markov models, of allowed and of blocked URLs, that look back up to ``order`` characters.

    Both use the longest context that was seen ``min_context_count`` times, so they grow with the URLs that teach them.
    ``contexts`` sizes the broadcast of their most frequent entries. The rest are joined, so it changes no score. A URL
    is blocked when its calibrated probability of being a blocked one exceeds ``block_above``.
    """

    order: int = 5
    contexts: int = 4_000
    min_context_count: int = 5
    block_above: float = 0.5


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    models: UrlModelSettings = UrlModelSettings(),
    *,
    url: str = "url",
    carry: PassthroughColumns = None,
) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that fits, ``verdict``, ``log_ratio`` and ``block_probability``.

    ``rules`` is a short list, and the longest that fits decides. All distinct URLs that rules decide teach or calibrate
    the models, which decide the rest. ``log_ratio`` is the log-likelihood per character under the model of blocked
    URLs minus that under the other. Unless both kinds were seen, the models abstain and allow.

    The host follows the first ``://`` and has A to Z in lower case. A URL that is null or has no ``://`` has an empty
    host and path, and is left to the models. Of equally long rules, ``block`` wins. URLs are read whole. Repeated rows
    are judged alike and all returned. An empty table gives no rows.
    """
    ruled = _apply_rules(
        pages.selectExpr(
            pack_passthrough_columns(pages, carry), f"{sanitize_text(url)} AS url"
        ),
        rules,
    )
    with Scratch(pages.sparkSession, "urls") as scratch:
        distinct = ruled.select("url", "ruling").distinct()
        urls = scratch.keep(
            distinct.selectExpr(
                "unhex(md5(url)) AS digest",
                "ruling",
                f"pmod(xxhash64(url), {_NUM_FOLDS}) = 0 AS calibrates",
                f"{_normalize_url(models.order)} AS spelling",
            )
        )
        characters = _explode_characters(urls, models.order)
        grams = scratch.keep(_count_ngrams(characters))
        contexts = scratch.keep(_fit_markov_models(grams, models))
        ratios = scratch.keep(_compute_ngram_log_ratios(grams, contexts, models))
        scores = materialize(_compute_url_log_ratios(characters, ratios, models))

    estimates = scores.selectExpr(
        "digest", "log_ratio", f"{_fit_calibration(scores)} AS block_probability"
    )
    estimated = null_safe_join(
        ruled.selectExpr("*", "unhex(md5(url)) AS digest"), estimates, ["digest"]
    )
    verdict = f"coalesce(ruling, IF(block_probability > {models.block_above}D, '{BLOCK}', '{ALLOW}')) AS verdict"
    results = ("host", "path", "rule", "verdict", "log_ratio", "block_probability")
    return unpack_passthrough_columns(estimated.selectExpr("*", verdict), *results)


def _apply_rules(rows: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the winning ``rule`` and its ``ruling``."""
    part = "regexp_extract(url, '://([^/?#]*)([^?#]*)', {})"
    host = f"translate({part.format(1)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    fitting = "".join(
        f"IF(endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}),"
        f" named_struct('rule', {literal(rule.host + rule.path)}, 'ruling', '{rule.verdict}'), NULL), "
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    )
    winner = f"coalesce({fitting}CAST(NULL AS struct<rule: string, ruling: string>)) AS winner"
    parsed = rows.selectExpr("*", f"{host} AS host", f"{part.format(2)} AS path")
    return parsed.selectExpr("*", winner).selectExpr("* EXCEPT (winner)", "winner.*")


def _normalize_url(order: int) -> str:
    """A URL in the models' symbols, without its scheme and with all digits alike, as bytes that can be cut cheaply."""
    folded = (
        "regexp_replace(lower(regexp_replace(url, '[^!-~]', chr(127))), '[0-9]', '0')"
    )
    return (
        f"binary(space({order}) || regexp_replace({folded}, '^[a-z]+://', '') || ' ')"
    )


def _explode_characters(urls: DataFrame, order: int) -> DataFrame:
    """A row for each ``symbol`` of each spelling, with the ``history`` of characters before it."""
    grams = f"transform(sequence(1, length(spelling) - {order}), at -> substring(spelling, at, {order + 1}))"
    return urls.selectExpr(
        "* EXCEPT (spelling)", f"explode({grams}) AS gram"
    ).selectExpr(
        "* EXCEPT (gram)",
        f"string(substring(gram, 1, {order})) AS history",
        f"ascii(string(substring(gram, {order + 1}))) - {_FIRST_SYMBOL} AS symbol",
    )


def _count_ngrams(characters: DataFrame) -> DataFrame:
    """Each distinct ``history`` and ``symbol``: its ``uses`` in all URLs, and in those that teach each model."""
    taught = (
        f"count_if(ruling = '{verdict}' AND NOT calibrates) AS {verdict}"
        for verdict in VERDICTS
    )
    return characters.groupBy("history", "symbol").agg(
        *exprs("count(*) AS uses", *taught)
    )


def _fit_markov_models(grams: DataFrame, models: UrlModelSettings) -> DataFrame:
    """Every ``context`` that was ``seen`` often enough, with its followers in each kind of URL."""
    return (
        grams.filter(f"{ALLOW} + {BLOCK} > 0")
        .selectExpr(_EXPLODE_CONTEXTS_EXPR, "symbol", *VERDICTS)
        .groupBy("context", "symbol")
        .agg(*exprs(*(f"sum({verdict}) AS {verdict}" for verdict in VERDICTS)))
        .groupBy("context")
        .agg(
            *exprs(
                f"sum({ALLOW} + {BLOCK}) AS seen",
                *(f"{_transition_counts_expr(name)} AS {name}" for name in VERDICTS),
            )
        )
        .filter(f"seen >= {models.min_context_count}")
    )


def _transition_counts_expr(verdict: str) -> str:
    """How often a context was followed in one kind of URL: in ``total``, and by symbol."""
    by_symbol = f"map_from_entries(collect_list(struct(symbol, {verdict})) FILTER (WHERE {verdict} > 0))"
    return f"named_struct('total', sum({verdict}), 'counts', {by_symbol})"


def _compute_ngram_log_ratios(
    grams: DataFrame, contexts: DataFrame, models: UrlModelSettings
) -> DataFrame:
    """Each gram's ``ratio``: the log of its symbol's probability after its history if blocked over if allowed."""
    gram = ["history", "symbol", "uses"]
    wanted = grams.selectExpr(*gram, _EXPLODE_CONTEXTS_EXPR)
    links = _skew_aware_left_join(
        wanted, contexts, ["context"], "seen", models.contexts * (models.order + 1)
    )
    link = f"struct(length(context) AS size, {', '.join(f'{_context_stats_expr(name)} AS {name}' for name in VERDICTS)})"
    return (
        links.groupBy(*gram)
        .agg(
            *exprs(
                f"sort_array(collect_list({link}) FILTER (WHERE seen IS NOT NULL)) AS chain"
            )
        )
        .selectExpr(
            *gram,
            f"float(ln({_witten_bell_probability_expr(BLOCK)} / {_witten_bell_probability_expr(ALLOW)})) AS ratio",
        )
    )


def _context_stats_expr(verdict: str) -> str:
    """How often a context was followed in one kind of URL: in ``total``, by how many ``symbols``, and by this one."""
    hits = f"coalesce(try_element_at({verdict}.counts, symbol), 0)"
    return f"named_struct('total', {verdict}.total, 'symbols', size({verdict}.counts), 'hits', {hits})"


def _witten_bell_probability_expr(verdict: str) -> str:
    """The Witten-Bell probability of a symbol, built up from a uniform one along a ``chain`` of contexts."""
    total, symbols, hits = (
        f"link.{verdict}.{name}" for name in ("total", "symbols", "hits")
    )
    step = f"(shorter, link) -> IF({total} = 0, shorter, ({hits} + {symbols} * shorter) / ({total} + {symbols}))"
    return f"aggregate(chain, 1D / {_SYMBOLS}, {step})"


def _compute_url_log_ratios(
    characters: DataFrame, ratios: DataFrame, models: UrlModelSettings
) -> DataFrame:
    """Each URL's mean log ratio. Its frequent grams stay in its task, which adds them up before the shuffle."""
    scored = _skew_aware_left_join(
        characters, ratios, ["history", "symbol"], "uses", models.contexts * _SYMBOLS
    )
    return scored.groupBy("digest", "ruling", "calibrates").agg(
        *exprs("avg(ratio) AS log_ratio")
    )


def _skew_aware_left_join(
    rows: DataFrame, entries: DataFrame, on: list[str], weight: str, most: int
) -> DataFrame:
    """Left-join rows to all entries, without shuffling the rows of hot keys.

    Entries with at least one part in ``most`` of the total ``weight`` are broadcast, and there cannot be more than
    ``most`` of those. Only the rows that find none of them go on to a join with the rest.
    """
    [total] = entries.selectExpr(f"coalesce(sum({weight}), 0)").first()
    frequent = F.expr(f"{weight} >= {math.ceil(total / most)}")
    hot = entries.filter(frequent)
    others = rows.join(F.broadcast(hot.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(hot), on).unionByName(
        null_safe_join(others, entries.filter(~frequent), on)
    )


def _fit_calibration(scores: DataFrame) -> str:
    """The probability of ``block`` given ``log_ratio``, if both kinds' unseen ratios are normal with one variance.

    Where the calibrating URLs lack a kind or do not tell the kinds apart, the ratio is taken as the log odds.
    """
    figures = [
        "count(unseen)",
        "avg(unseen)",
        "var_pop(unseen)",
        "count_if(unseen IS NULL) AS taught",
    ]
    ruled = scores.filter("ruling IS NOT NULL").selectExpr(
        "ruling", "IF(calibrates, log_ratio, NULL) AS unseen"
    )
    kinds = {
        row.ruling: row[1:4]
        for row in ruled.groupBy("ruling").agg(*exprs(*figures)).collect()
        if row.taught
    }
    if len(kinds) < 2:
        return "CAST(NULL AS double)"
    (allowed, low, allowed_variance), (blocked, high, blocked_variance) = (
        kinds[ALLOW],
        kinds[BLOCK],
    )
    slope, offset = 1.0, 0.0
    if allowed and blocked and high > low:
        variance = (allowed * allowed_variance + blocked * blocked_variance) / (
            allowed + blocked
        )
        slope = (high - low) / max(variance, _MIN_VARIANCE)
        offset = math.log(blocked / allowed) - slope * (high + low) / 2
    return f"0.5 + tanh(({slope}D * log_ratio + {offset}D) / 2) / 2"
