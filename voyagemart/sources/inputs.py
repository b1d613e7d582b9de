"""Input table schemas and a reader for a folder of Parquet inputs."""

from collections.abc import Iterator, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from voyagemart.runtime.files import HadoopFileSystem
from voyagemart.schema import DIMENSIONS, FOREIGN_KEYS, Table

VOYAGES = Table(
    "viagem",
    {
        "idviagem": "bigint",
        "status": "string",
        "tipoviagem": "string",
        "datapartida": "date",
        "datachegada": "date",
        "barco_idbarco": "bigint",
        "condutor_idcondutor": "bigint",
        "localizacao_idlocalizacao": "bigint",  # origin
        "localizacao_idlocalizacao1": "bigint",  # destination
    },
    key="idviagem",
)
LOCATIONS = Table(
    "localizacao",
    {"idlocalizacao": "bigint", "cidade": "string", "pais": "string"},
    key="idlocalizacao",
)
SHIPS = Table(
    "barco",
    {
        "idbarco": "bigint",
        "nomebarco": "string",
        "tamanhobarco": "decimal(13,4)",
        "paisbarco": "string",
        "tipobarco": "string",
        "capacidadeteu": "int",
        "empresabarco_idempresabarco": "bigint",
    },
    key="idbarco",
)
COMPANIES = Table(
    "empresabarco",
    {
        "idempresabarco": "bigint",
        "nomeempresabarco": "string",
        "paisempresabarco": "string",
        "emailempresabarco": "string",
    },
    key="idempresabarco",
)
SKIPPERS = Table(
    "condutor",
    {
        "idcondutor": "bigint",
        "nomecondutor": "string",
        "idadecondutor": "int",
        "certificacao": "string",
    },
    key="idcondutor",
)
FEES = Table("taxas", {"viagem_idviagem": "bigint", "valor": "decimal(12,2)"})
CONTAINERS = Table(
    "contentores",
    {
        "idcontentor": "bigint",
        "viagem_idviagem": "bigint",
        "pesocontentor": "decimal(12,2)",
    },
)
ERP_TABLES = (VOYAGES, LOCATIONS, SHIPS, COMPANIES, SKIPPERS, FEES, CONTAINERS)

SHIP_EXTRACTS = Table(
    "barco_extratos", {"sequencia": "bigint", "dataextracao": "date", **SHIPS.columns}
)
# A ship's extracts are ordered by extraction date, then by arrival sequence.
EXTRACT_ORDER_COLUMNS = ("dataextracao", "sequencia")

# An incremental extract holds voyages inserted or updated since the initial one, with all their fees and containers.
INCREMENTAL_TABLES = {
    table: replace(table, name=f"{table.name}_posterior")
    for table in (VOYAGES, FEES, CONTAINERS)
}

# History record fields, named as in the file headers.
REQUIRED_FEED_FIELDS = (
    "cidade_origem",
    "pais_origem",
    "cidade_destino",
    "pais_destino",
    "nomecondutor",
    "idadecondutor",
    "sexo",
    "certificacao",
    "nomebarco",
    "tipobarco",
    "capacidadeteu",
)
OPTIONAL_FEED_FIELDS = (
    "datapartida",
    "datachegada",
    "taxa",
    "numerocontentares",
    "peso",
)
FEED_FIELDS = REQUIRED_FEED_FIELDS + OPTIONAL_FEED_FIELDS

# ``linha`` is a record's unique position in the whole feed and ``ficheiro`` is its source file.
FEED = Table(
    "historico",
    {"linha": "bigint", "ficheiro": "string", **dict.fromkeys(FEED_FIELDS, "string")},
)
FEED_TEXT = Table(
    "historico_csv", {"linha": "bigint", "ficheiro": "string", "texto": "string"}
)

# External insert statements, applied in ``instrucao`` order. ``tabela`` is the target dimension.
MEMBER_STATEMENTS = Table(
    "suplemento_membros",
    {
        "instrucao": "bigint",
        "tabela": "string",
        **{
            column: data_type
            for dimension in DIMENSIONS
            for column, data_type in dimension.columns.items()
        },
    },
)
FACT_STATEMENTS = Table(
    "suplemento_viagens",
    {
        "instrucao": "bigint",
        "receitataxas": "decimal(12,2)",
        "numcontentores": "int",
        "teutotal": "decimal(12,2)",
        "contagemviagens": "int",
        "numdias": "int",
        **dict.fromkeys(FOREIGN_KEYS, "bigint"),
    },
)
SUPPLEMENT_TABLES = (MEMBER_STATEMENTS, FACT_STATEMENTS)

INPUT_TABLES = {
    table.name: table
    for table in (
        *ERP_TABLES,
        SHIP_EXTRACTS,
        *INCREMENTAL_TABLES.values(),
        FEED,
        FEED_TEXT,
        *SUPPLEMENT_TABLES,
    )
}


class InputFolder(Mapping[str, DataFrame]):
    """Input tables read lazily from ``<folder>/<name>.parquet`` or ``locations``. Unused tables need not exist."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._locations = locations or {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(INPUT_TABLES[name].ddl)
            self._opened[name] = reader.parquet(self._path(name))
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        """Return whether the table's path exists."""
        return name in INPUT_TABLES and HadoopFileSystem(
            self._spark, self._path(name)
        ).exists(self._path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_TABLES)

    def __len__(self) -> int:
        return len(INPUT_TABLES)

    def stored_bytes(self, table: Table) -> int:
        return HadoopFileSystem(self._spark, self._path(table.name)).size(
            self._path(table.name)
        )

    def _path(self, name: str) -> str:
        return self._locations.get(name, f"{self._folder}/{name}.parquet")
