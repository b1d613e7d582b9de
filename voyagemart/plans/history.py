"""Parse the string-typed history feed into typed rows, dimension members and facts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from voyagemart.functions.amounts import round_or_zero
from voyagemart.functions.dates import calendar_parts, duration_days
from voyagemart.functions.labels import port_label
from voyagemart.functions.parsing import (
    parse_date,
    parse_integer,
    parse_money,
    parse_optional_integer,
    parse_weight,
)
from voyagemart.functions.sql import as_json, exprs, literal, union_all
from voyagemart.operators.integrity import exceeds_limits_sql
from voyagemart.operators.joins import prefilter_by_bitmap
from voyagemart.operators.members import assign_member_ids, resolve_member_id
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.scratch import Materializer, checkpoint
from voyagemart.schema import (
    COMPANY,
    DATE,
    MEASURES,
    ORIGIN,
    SHIP,
    SKIPPER,
    VOYAGE_TYPE,
    Dimension,
    Tables,
)
from voyagemart.sources.inputs import FEED_FIELDS

# Dimensions populated from the feed. For the other two, every history fact references a placeholder member.
FEED_DIMENSIONS = (DATE, ORIGIN, SHIP, SKIPPER)
PLACEHOLDERS = {
    COMPANY: {
        "nomeempresabarco": "Empresa Desconhecida",
        "paisempresa": "N/A",
        "emailempresa": "N/A",
    },
    VOYAGE_TYPE: {"descricaotipoviagem": "Viagem CSV"},
}

# Expressions for the attributes of new members that are not part of the join key.
_INFERRED_ATTRIBUTES = {
    **calendar_parts("datacompleta"),
    "nomeporto": port_label("cidade", "pais"),
    "tamanhobarco": f"CAST(0 AS {SHIP.columns['tamanhobarco']})",
    "paisbarco": literal("Desconhecido"),
}

# Parsers for the source fields of measures. A measure defaults to 0 when its field cannot be parsed.
MEASURE_PARSERS = {
    "taxa": parse_money,
    "numerocontentares": parse_integer,
    "peso": parse_weight,
    "datapartida": parse_date,
}

# Predicates on ``validate_feed`` output. A row with an invalid arrival date yields no fact but still adds members.
# The first two avoid ``outcome`` so that the destination filter can be pushed down to the scan.
IS_ACCEPTED = "(to_port AND idadecondutor IS NOT NULL AND capacidadeteu IS NOT NULL)"
IS_LOADED = f"({IS_ACCEPTED} AND datacompleta IS NOT NULL)"
HAS_INVALID_NATURAL_KEY = "outcome IN ('bad_age', 'bad_capacity')"
IS_REJECTED = "outcome IN ('bad_age', 'bad_capacity', 'bad_arrival')"
EXCEEDS_COLUMN_LIMITS = f"({IS_ACCEPTED} AND ({' OR '.join(exceeds_limits_sql(dim, dim.natural_key) for dim in FEED_DIMENSIONS)}))"


def bound_for_port(rules: LoadRules) -> str:
    """Return a case-sensitive SQL predicate matching raw feed rows whose destination is the port."""
    city = literal(rules.feed_port_city)
    country = literal(rules.port_country)
    return f"(contains(cidade_destino, {city}) AND pais_destino = {country})"


def validate_feed(feed: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Parse feed rows into typed mart columns, adding an ``outcome`` and retaining each field as ``raw_<field>``.

    The outcome is the first match among 'other_destination', 'bad_age', 'bad_capacity',
    'bad_arrival' and 'loaded'. Null strings become empty strings and unparseable measures become 0.
    """
    string_fields = {
        "nomecondutor": "nomecondutor",
        "sexo": "sexo",
        "tipocertificado": "certificacao",
        "nomebarco": "nomebarco",
        "tipobarco": "tipobarco",
        "cidade": "cidade_origem",
        "pais": "pais_origem",
    }
    string_exprs = {
        column: f"coalesce({field}, '')" for column, field in string_fields.items()
    }
    parsers = {**MEASURE_PARSERS, "taxa": partial(parse_money, rate=rules.eur_per_usd)}
    parsed = feed.selectExpr(
        "linha",
        "ficheiro",
        *(f"{field} AS raw_{field}" for field in FEED_FIELDS),
        f"{bound_for_port(rules)} AS to_port",
        *(f"{expr} AS {column}" for column, expr in string_exprs.items()),
        f"{port_label(string_exprs['cidade'], string_exprs['pais'])} AS nomeporto",
        f"{parse_integer('idadecondutor')} AS idadecondutor",
        f"{parse_optional_integer('capacidadeteu')} AS capacidadeteu",
        f"{parse_date('datachegada')} AS datacompleta",
        *(f"{parse(field)} AS {field}" for field, parse in parsers.items()),
    )
    outcome_expr = """
        CASE WHEN to_port IS NOT TRUE THEN 'other_destination'
             WHEN idadecondutor IS NULL THEN 'bad_age'
             WHEN capacidadeteu IS NULL THEN 'bad_capacity'
             WHEN datacompleta IS NULL THEN 'bad_arrival'
             ELSE 'loaded' END"""
    measure_exprs = {
        "receitataxas": round_or_zero("taxa"),
        "numcontentores": "coalesce(numerocontentares, 0)",
        "teutotal": round_or_zero("peso"),
        "contagemviagens": "1",
        "numdias": f"coalesce({duration_days('datacompleta', 'datapartida')}, 0)",
    }
    return parsed.selectExpr(
        f"* EXCEPT ({', '.join(MEASURE_PARSERS)})",
        *(
            f"CAST({expr} AS {MEASURES[name]}) AS {name}"
            for name, expr in measure_exprs.items()
        ),
        f"{outcome_expr} AS outcome",
    )


def with_rejection_reason(validated: DataFrame, check_width: bool = False) -> DataFrame:
    """Add the quarantine ``reason``, if any, and replace the raw fields with a JSON ``record`` of rejected rows."""
    reason = f"CASE WHEN {check_width} AND {EXCEEDS_COLUMN_LIMITS} THEN 'too_wide' WHEN {IS_REJECTED} THEN outcome END AS reason"
    raw = {f"raw_{field}": field for field in FEED_FIELDS}
    record = as_json(f"{column} AS {field}" for column, field in raw.items())
    return validated.selectExpr(
        f"* EXCEPT ({', '.join(raw)})",
        reason,
        f"IF(reason IS NULL, NULL, {record}) AS record",
    )


def summarize_file_validation(validated: DataFrame, check_width: bool) -> DataFrame:
    """Count ``port_rows``, ``bad_rows`` and ``wide_rows`` per file. ``published`` is true if the whole file passes."""
    counts = validated.groupBy("ficheiro").agg(
        *exprs(
            "count_if(to_port) AS port_rows",
            f"count_if({HAS_INVALID_NATURAL_KEY}) AS bad_rows",
            f"count_if({EXCEEDS_COLUMN_LIMITS}) AS wide_rows",
        )
    )
    return counts.selectExpr(
        "*", f"bad_rows = 0 AND NOT ({check_width} AND wide_rows > 0) AS published"
    )


class FeedMembers:
    """One dimension's members referenced by a validated feed, matched against the existing ``members``.

    New members get sequential ids following ``after``, in order of first appearance in the feed.
    Feed keys are never null, so an existing member with a null key never matches. ``prune`` filters out unreferenced
    members before the shuffle, which is worthwhile when the feed is smaller than the dimension.
    """

    def __init__(
        self,
        validated: DataFrame,
        dimension: Dimension,
        members: DataFrame,
        after: int,
        rules: LoadRules = DEFAULT_RULES,
        keep: Materializer = checkpoint,
        prune: bool = False,
    ):
        self.dimension = dimension
        self._matched_on = dimension.natural_key
        if dimension is ORIGIN and rules.legacy:
            self._matched_on = ("cidade", "pais")
            members = members.withColumnRenamed("nomeporto", "cidade")
        feed_rows = validated.filter(IS_LOADED if dimension is DATE else IS_ACCEPTED)
        if prune:
            key_hash = f"xxhash64({', '.join(self._matched_on)})"
            members = prefilter_by_bitmap(members, key_hash, feed_rows, key_hash)
        self._ids = assign_member_ids(
            feed_rows, members, self._matched_on, dimension.key, "linha", after, keep
        )

    def new(self) -> DataFrame:
        """Return the members to insert, with their first feed line (``first_linha``) and row count (``feed_rows``)."""
        key_columns = (self.dimension.key, *self._matched_on)
        columns = (
            (
                column
                if column in key_columns
                else f"{_INFERRED_ATTRIBUTES[column]} AS {column}"
            )
            for column in self.dimension.columns
        )
        return self._ids.filter("is_new").selectExpr(
            *columns, "first_seen AS first_linha", "occurrences AS feed_rows"
        )

    def with_foreign_key(self, df: DataFrame) -> DataFrame:
        """Add this dimension's foreign key to loaded feed rows."""
        key_lookup = self._ids.selectExpr(
            *self._matched_on, f"{self.dimension.key} AS {self.dimension.foreign_key}"
        )
        return df.join(key_lookup, list(self._matched_on), "left")


def resolve_placeholder_ids(dimensions: Tables) -> DataFrame:
    """Return one ``resolve_member_id`` row each for the placeholder company and voyage type."""
    return union_all(
        resolve_member_id(dimensions[dimension.name], dimension, attributes)
        for dimension, attributes in PLACEHOLDERS.items()
    )


class Placeholders:
    """The ``ids`` of the placeholder members, and the ``new`` rows to insert for those that do not exist yet."""

    def __init__(self, dimensions: Tables):
        resolved = resolve_placeholder_ids(dimensions)
        rows_by_dimension = {row.dimension: row for row in resolved.collect()}
        self.ids = {
            dimension: rows_by_dimension[dimension.name].member_id
            for dimension in PLACEHOLDERS
        }
        self.new = {
            dimension: resolved.sparkSession.range(1, numPartitions=1).selectExpr(
                f"bigint({self.ids[dimension]}) AS {dimension.key}",
                *(
                    f"{literal(value)} AS {column}"
                    for column, value in attributes.items()
                ),
            )
            for dimension, attributes in PLACEHOLDERS.items()
            if rows_by_dimension[dimension.name].created
        }


def history_facts(
    validated: DataFrame, members: list[FeedMembers], fixed_ids: Mapping[Dimension, int]
) -> DataFrame:
    """Build one fact per loaded row, including duplicates, with foreign keys to the given dimensions."""
    facts = validated.filter(IS_LOADED)
    for feed_members in members:
        facts = feed_members.with_foreign_key(facts)
    return facts.selectExpr(
        *MEASURES,
        *(feed_members.dimension.foreign_key for feed_members in members),
        *(
            f"bigint({member_id}) AS {dimension.foreign_key}"
            for dimension, member_id in fixed_ids.items()
        ),
        "'history' AS source",
        "linha AS source_id",
        "ficheiro AS source_file",
    )
