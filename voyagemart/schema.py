"""Star schema definitions: six dimensions, the fact table and the quarantine table, with their keys and limits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

Tables = Mapping[str, DataFrame]

# Exclusive upper bound on the absolute value of an amount in the relational warehouse.
AMOUNT_LIMIT = 100_000_000


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, its columns with their Spark SQL types, and an optional integer primary key.

    ``text_limits`` (in code points) and ``amounts`` list the columns that the relational warehouse
    constrains. Violations are reported, but values are never truncated.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    text_limits: Mapping[str, int] = field(default_factory=dict)
    amounts: tuple[str, ...] = ()

    @staticmethod
    def like(name: str, df: DataFrame) -> Table:
        """Create a table definition from the schema of ``df``."""
        return Table(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def extended(self, **columns: str) -> Table:
        """Return a copy of this table definition with additional columns."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in the declared order, cast to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table.

    ``natural_key`` identifies a member when no id is available. ``generated_key`` marks dimensions
    whose surrogate keys are generated per extract and so are not stable across loads. ``insert_only``
    attributes are set when a member is inserted and never updated.
    """

    natural_key: tuple[str, ...] = ()
    generated_key: bool = False
    insert_only: tuple[str, ...] = ()

    @property
    def foreign_key(self) -> str:
        """The fact column that references this dimension."""
        return f"{self.name}_{self.key}"

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column != self.key)


DATE = Dimension(
    "tempo",
    {
        "idtempo": "bigint",
        "datacompleta": "date",
        "semestre": "int",
        "ano": "int",
        "mes": "int",
        "dia": "int",
    },
    key="idtempo",
    natural_key=("datacompleta",),
    generated_key=True,
)
ORIGIN = Dimension(
    "localizacaoorigem",
    {"idorigem": "bigint", "nomeporto": "string", "pais": "string"},
    key="idorigem",
    text_limits={"nomeporto": 60, "pais": 16},
    natural_key=("nomeporto", "pais"),
)
SHIP = Dimension(
    "barco",
    {
        "idbarco": "bigint",
        "nomebarco": "string",
        "tamanhobarco": "decimal(12,2)",
        "paisbarco": "string",
        "tipobarco": "string",
        "capacidadeteu": "int",
    },
    key="idbarco",
    text_limits={"nomebarco": 20, "paisbarco": 16, "tipobarco": 19},
    amounts=("tamanhobarco",),
    natural_key=("nomebarco", "tipobarco", "capacidadeteu"),
)
SKIPPER = Dimension(
    "condutor",
    {
        "idcondutor": "bigint",
        "nomecondutor": "string",
        "idadecondutor": "int",
        "sexo": "string",
        "tipocertificado": "string",
    },
    key="idcondutor",
    text_limits={"nomecondutor": 27, "sexo": 3, "tipocertificado": 18},
    natural_key=("nomecondutor", "idadecondutor", "sexo", "tipocertificado"),
    insert_only=("sexo",),
)
COMPANY = Dimension(
    "empresabarco",
    {
        "idempresabarco": "bigint",
        "nomeempresabarco": "string",
        "paisempresa": "string",
        "emailempresa": "string",
    },
    key="idempresabarco",
    text_limits={"nomeempresabarco": 20, "paisempresa": 18, "emailempresa": 33},
    natural_key=("nomeempresabarco", "paisempresa", "emailempresa"),
)
VOYAGE_TYPE = Dimension(
    "tipoviagem",
    {"idtipoviagem": "bigint", "descricaotipoviagem": "string"},
    key="idtipoviagem",
    text_limits={"descricaotipoviagem": 13},
    natural_key=("descricaotipoviagem",),
    generated_key=True,
)
DIMENSIONS = (DATE, ORIGIN, SHIP, SKIPPER, COMPANY, VOYAGE_TYPE)

# Revenue in euros, container count, container weight (not TEU, despite the name), voyage count and duration in days.
MEASURES = {
    "receitataxas": "decimal(18,2)",
    "numcontentores": "bigint",
    "teutotal": "decimal(18,2)",
    "contagemviagens": "int",
    "numdias": "int",
}
FOREIGN_KEYS = tuple(
    dimension.foreign_key
    for dimension in (DATE, ORIGIN, VOYAGE_TYPE, COMPANY, SKIPPER, SHIP)
)

FACT = Table(
    "viagens",
    {"idviagens": "bigint", **MEASURES, **dict.fromkeys(FOREIGN_KEYS, "bigint")},
    key="idviagens",
    amounts=("receitataxas", "teutotal"),
)
STAR_TABLES = (*DIMENSIONS, FACT)

# Lineage columns trace every stored fact and quarantined row back to its source row.
LINEAGE = {"source": "string", "source_id": "bigint", "source_file": "string"}
SOURCES = ("erp", "history", "supplement")

STORED_FACT = FACT.extended(**LINEAGE, load_number="int")
QUARANTINE = Table(
    "quarantine",
    {**LINEAGE, "reason": "string", "record": "string", "load_number": "int"},
)
