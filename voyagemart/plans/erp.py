"""Build dimensions and facts from the seven operational (ERP) tables."""

from functools import cached_property

from pyspark.sql import DataFrame

from voyagemart.functions.amounts import round_or_zero
from voyagemart.functions.dates import calendar_columns, calendar_parts, duration_days
from voyagemart.functions.labels import port_label
from voyagemart.functions.sql import literal
from voyagemart.operators.joins import null_safe_join, prefilter_by_bitmap
from voyagemart.operators.ordering import with_row_number
from voyagemart.plans.measures import with_containers, with_fees, with_measures
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.concurrency import map_concurrently
from voyagemart.runtime.scratch import Materializer, checkpoint
from voyagemart.schema import (
    COMPANY,
    DATE,
    DIMENSIONS,
    ORIGIN,
    SHIP,
    SKIPPER,
    VOYAGE_TYPE,
    Dimension,
    Tables,
)
from voyagemart.sources.inputs import (
    COMPANIES,
    CONTAINERS,
    FEES,
    LOCATIONS,
    SHIPS,
    SKIPPERS,
    VOYAGES,
)

# The ERP does not record a skipper's sex.
UNKNOWN_SEX = "U"

# Predicates on ``Erp.checked_voyages`` that exclude a completed voyage to the port from the fact table.
_VALIDATION_RULES = {
    "no_arrival": "datacompleta IS NULL",
    "no_departure": "datapartida IS NULL",
    "unknown_origin": "origin_found IS NULL",
    "unknown_skipper": "skipper_found IS NULL",
    "unknown_ship": "ship_found IS NULL",
    "unknown_company": "ship_found AND company_found IS NULL",
}


def to_ship_members(ships: DataFrame, *extra_exprs: str) -> DataFrame:
    """Map ERP ship rows to the ship dimension schema, appending any ``extra_exprs``."""
    size_expr = f"CAST({round_or_zero('tamanhobarco')} AS {SHIP.columns['tamanhobarco']}) AS tamanhobarco"
    return ships.selectExpr(
        "idbarco",
        "nomebarco",
        size_expr,
        "paisbarco",
        "tipobarco",
        "capacidadeteu",
        *extra_exprs,
    )


class Erp:
    """A star schema view of the operational tables.

    Reports can query it directly, without a persisted mart, and read only the tables they need.
    Columns use their mart names throughout. ``keep`` materializes the dates and voyage types
    when their surrogate keys are generated.
    """

    def __init__(
        self,
        tables: Tables,
        rules: LoadRules = DEFAULT_RULES,
        keep: Materializer = checkpoint,
    ):
        self.tables = tables
        self.rules = rules
        self._keep = keep
        self._members: dict[Dimension, DataFrame] = {}

    @cached_property
    def port(self) -> DataFrame:
        """The ``destination`` ids of the locations that match the configured port."""
        city = literal(self.rules.erp_port_city.lower())
        country = literal(self.rules.port_country.lower())
        is_port = f"contains(lower(cidade), {city}) AND lower(pais) = {country}"
        return (
            self.tables[LOCATIONS.name]
            .filter(is_port)
            .selectExpr("idlocalizacao AS destination")
        )

    @cached_property
    def harbours(self) -> DataFrame:
        """All locations mapped to the origin dimension schema, plus the raw ``cidade`` column."""
        label_expr = f"{port_label('cidade', 'pais')} AS nomeporto"
        return self.tables[LOCATIONS.name].selectExpr(
            "idlocalizacao AS idorigem", label_expr, "pais", "cidade"
        )

    @cached_property
    def voyages(self) -> DataFrame:
        """All voyages. ``datacompleta`` is the arrival date and ``completed`` is null when the status is null."""
        return self.tables[VOYAGES.name].selectExpr(
            "idviagem",
            f"lower(status) = {literal(self.rules.completed_status.lower())} AS completed",
            "tipoviagem AS descricaotipoviagem",
            "datapartida",
            "datachegada AS datacompleta",
            *calendar_columns("datachegada"),
            f"{duration_days('datachegada', 'datapartida')} AS numdias",
            "1 AS contagemviagens",
            "barco_idbarco AS idbarco",
            "condutor_idcondutor AS idcondutor",
            "localizacao_idlocalizacao AS idorigem",
            "localizacao_idlocalizacao1 AS destination",
        )

    @cached_property
    def bound_for_port(self) -> DataFrame:
        """The voyages whose destination is the port, regardless of status."""
        return self.voyages.join(self.port, "destination", "left_semi")

    @cached_property
    def candidates(self) -> DataFrame:
        """Completed voyages to the port, inner-joined to ships to add the ship attributes and company id."""
        ships = to_ship_members(
            self.tables[SHIPS.name], "empresabarco_idempresabarco AS idempresabarco"
        )
        return self.bound_for_port.filter("completed").join(ships, "idbarco")

    @cached_property
    def loadable(self) -> DataFrame:
        """The candidates to load as facts: both dates are non-null and every foreign key resolves."""
        return (
            self.candidates.filter(
                "datapartida IS NOT NULL AND datacompleta IS NOT NULL"
            )
            .join(self.members(COMPANY), "idempresabarco")
            .join(self.harbours, "idorigem")
            .join(self.members(SKIPPER), "idcondutor")
        )

    @cached_property
    def port_voyages(self) -> DataFrame:
        """``checked_voyages`` filtered to the port and materialized. Dimensions built later reuse this result.

        Derived columns are recomputed on read to avoid shuffling or writing them.
        """
        derived_exprs = {
            **calendar_parts("datacompleta"),
            "numdias": duration_days("datacompleta", "datapartida"),
            "contagemviagens": "1",
            "to_port": "true",
            **_build_validation_exprs(),
        }
        validated = self.checked_voyages().filter("to_port")
        materialized = self._keep(validated.drop(*derived_exprs))
        validated = materialized.selectExpr(
            *(f"{derived_exprs.get(col, col)} AS {col}" for col in validated.columns)
        )
        self.bound_for_port = validated.select(*self.voyages.columns)
        return validated

    def facts(self, *columns: str, where: str | None = None) -> DataFrame:
        """Return one row per fact with the requested measures, dimension columns, ``idviagem`` or ``datapartida``.

        ``where`` is a predicate on the requested dimension columns. When it is set, the fees and containers of
        non-matching voyages are filtered out before the shuffle.
        """
        requested = set(columns)
        facts = self.loadable
        for dimension in (DATE, VOYAGE_TYPE):
            if dimension.key in requested:
                facts = self.with_generated_id(facts, dimension)
        if not where:
            return self.measured(facts, *requested).selectExpr(*columns)
        return self.measured_alone(facts.filter(where), *requested).selectExpr(*columns)

    def with_generated_id(self, voyages: DataFrame, dimension: Dimension) -> DataFrame:
        """Add the surrogate key of each voyage's date or type, or null if the dimension has no match."""
        key_lookup = self.members(dimension).selectExpr(
            dimension.key, *dimension.natural_key
        )
        return null_safe_join(voyages, key_lookup, dimension.natural_key)

    def measured(self, voyages: DataFrame, *columns: str) -> DataFrame:
        """Add the requested fee and container measures, reading only the source tables they need."""
        needs_fees = "receitataxas" in columns
        needs_containers = "numcontentores" in columns or "teutotal" in columns
        if self.rules.legacy and (needs_fees or needs_containers):
            return with_measures(voyages, self.tables, self.rules).selectExpr(
                "* EXCEPT (receitataxas, teutotal)",
                "legacy_revenue AS receitataxas",
                "legacy_weight AS teutotal",
            )
        if needs_fees:
            voyages = with_fees(voyages, self.tables[FEES.name], self.rules)
        if needs_containers:
            voyages = with_containers(voyages, self.tables[CONTAINERS.name])
        return voyages

    def measured_alone(self, voyages: DataFrame, *columns: str) -> DataFrame:
        """Add measures as ``measured`` does, but prefilter fees and containers to reduce the shuffle.

        Building the filter costs an extra pass over ``voyages``.
        """
        child_tables = {
            table.name: prefilter_by_bitmap(
                self.tables[table.name], "viagem_idviagem", voyages, "idviagem"
            )
            for table in (FEES, CONTAINERS)
        }
        return Erp(child_tables, self.rules).measured(voyages, *columns)

    def checked_voyages(self) -> DataFrame:
        """Return all voyages with an array of validation errors (``problems``) and a load outcome (``fate``).

        The outcome is the first match among 'not_completed', 'other_destination', 'unknown_ship',
        'quarantined' (any other validation error) and 'loaded'. ``to_port`` is true or null.
        """
        joined = self.voyages
        for lookup, join_key, *columns in (
            (self.port, "destination", "true AS to_port"),
            (
                self.tables[SHIPS.name],
                "idbarco",
                "true AS ship_found",
                "empresabarco_idempresabarco AS idempresabarco",
            ),
            (self.tables[COMPANIES.name], "idempresabarco", "true AS company_found"),
            (self.harbours, "idorigem", "true AS origin_found"),
            (self.tables[SKIPPERS.name], "idcondutor", "true AS skipper_found"),
        ):
            joined = joined.join(
                lookup.selectExpr(join_key, *columns), join_key, "left"
            )
        return joined.selectExpr(
            "*",
            *(
                f"{expr} AS {column}"
                for column, expr in _build_validation_exprs().items()
            ),
        )

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the members of a dimension. Date and voyage type surrogate keys are generated on first use."""
        if dimension not in self._members:
            builders = {
                DATE: self._dates,
                ORIGIN: self._origins,
                SHIP: self._ships,
                SKIPPER: self._skippers,
                COMPANY: self._companies,
                VOYAGE_TYPE: self._voyage_types,
            }
            self._members[dimension] = builders[dimension]()
        return self._members[dimension]

    def dimensions(
        self, dimensions: tuple[Dimension, ...] = DIMENSIONS
    ) -> dict[str, DataFrame]:
        """Build the given dimensions concurrently and return them keyed by table name."""
        member_dfs = map_concurrently(
            self.voyages.sparkSession, self.members, dimensions
        )
        return {dimension.name: df for dimension, df in zip(dimensions, member_dfs)}

    def _dates(self) -> DataFrame:
        """Return the distinct arrival dates of completed voyages to the port, loaded or not, with ids in date order."""
        days = (
            self.bound_for_port.filter("completed AND datacompleta IS NOT NULL")
            .selectExpr("datacompleta")
            .distinct()
        )
        numbered = with_row_number(days, ["datacompleta"], "idtempo", keep=self._keep)
        return numbered.selectExpr(
            "idtempo", "datacompleta", *calendar_columns("datacompleta")
        )

    def _origins(self) -> DataFrame:
        """Return the locations that are the origin of at least one voyage to the port."""
        origin_ids = self.bound_for_port.selectExpr("idorigem").distinct()
        return self.harbours.join(origin_ids, "idorigem").drop("cidade")

    def _ships(self) -> DataFrame:
        return to_ship_members(self.tables[SHIPS.name])

    def _skippers(self) -> DataFrame:
        sex_expr = f"{literal(UNKNOWN_SEX)} AS sexo"
        return self.tables[SKIPPERS.name].selectExpr(
            "idcondutor",
            "nomecondutor",
            "idadecondutor",
            sex_expr,
            "certificacao AS tipocertificado",
        )

    def _companies(self) -> DataFrame:
        return self.tables[COMPANIES.name].selectExpr(
            "idempresabarco",
            "nomeempresabarco",
            "paisempresabarco AS paisempresa",
            "emailempresabarco AS emailempresa",
        )

    def _voyage_types(self) -> DataFrame:
        """Return the distinct types of all voyages, including null, with ids in lexicographic order."""
        types = self.voyages.selectExpr("descricaotipoviagem").distinct()
        numbered = with_row_number(
            types, ["descricaotipoviagem"], "idtipoviagem", keep=self._keep
        )
        return numbered.selectExpr(*VOYAGE_TYPE.columns)


def _build_validation_exprs() -> dict[str, str]:
    """Build the SQL for ``problems`` and ``fate`` from a voyage's status, dates and dimension lookup flags."""
    error_exprs = ", ".join(
        f"IF({predicate}, {literal(name)}, NULL)"
        for name, predicate in _VALIDATION_RULES.items()
    )
    outcome_expr = f"""
        CASE WHEN completed IS NOT TRUE THEN 'not_completed'
             WHEN to_port IS NULL THEN 'other_destination'
             WHEN ship_found IS NULL THEN 'unknown_ship'
             WHEN {" OR ".join(_VALIDATION_RULES.values())} THEN 'quarantined'
             ELSE 'loaded' END"""
    return {"problems": f"array_compact(array({error_exprs}))", "fate": outcome_expr}
