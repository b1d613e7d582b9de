"""Random edge-case input tables with low cardinality, many nulls and duplicates, and extreme IDs and dates."""

import random
from datetime import date, timedelta

from tests.small_port import make_feed_row
from voyagemart.schema import DIMENSIONS
from voyagemart.sources.inputs import INPUT_TABLES

_IDS = [1, 2, 3, 4, 5, 6, -1, 0, 2**40]
_TEXTS = [
    "Ana",
    "Ana",
    "ana ",
    "Âna",
    "",
    "N/A",
    'it\'s; "x"\\',
    "🚢" * 16,
    "long " * 15,
]
_AMOUNTS = [
    "0",
    "0.25",
    "0.25",
    "-3.75",
    "1234.56",
    "99999999.99",
    "100000000.00",
    "-250000000.00",
]
_DAYS = [
    date(2019, 12, 20) + timedelta(days)
    for days in (0, 1, 2, 11, 12, 40, 193, 194, 366, 1400, 1700, 1900)
]
_VALUES_BY_TYPE = {
    "bigint": _IDS,
    "int": [0, 1, 40, 41, 42, -7, 2020],
    "string": _TEXTS,
    "date": _DAYS,
}
_VALUES_BY_COLUMN = {
    "status": ["concluida"] * 5 + ["CONCLUIDA", "concluida ", "cancelada"],
    "tipoviagem": ["carga", "mista", "", "Viagem CSV"],
    "localizacao_idlocalizacao1": [1, 1, 1, 1, 2, 3, 99],
    "viagem_idviagem": [1] * 40 + list(range(300)),
    "tabela": [dimension.name for dimension in DIMENSIONS] + ["Barco"],
    "datacompleta": [*_DAYS, date(1, 1, 1)],
}
_FEED_VALUES = {
    **dict.fromkeys(("cidade_origem", "pais_origem", "nomebarco"), _TEXTS[:5]),
    **dict.fromkeys(("nomecondutor", "certificacao", "tipobarco"), _TEXTS[:7]),
    **dict.fromkeys(
        ("idadecondutor", "capacidadeteu", "numerocontentares"),
        ["40", " +41", "42", "-7", "0"],
    ),
    **dict.fromkeys(
        ("datapartida", "datachegada"),
        [f"{day:%d/%m/%Y}" for day in _DAYS] + ["1/1/0001", "30/2/2020"],
    ),
    **dict.fromkeys(
        ("taxa", "peso"),
        ["0,25", "-0,005", "12.50", "1,5E+02", "999999999999,99", "NaN", " "],
    ),
}
_INVALID_FEED_OVERRIDES = [
    {"idadecondutor": "4O"},
    {"capacidadeteu": " "},
    {"sexo": "long"},
    {"pais_destino": None},
]

_KEYED_TABLE_ROW_COUNTS = {
    "viagem": 800,
    "barco_extratos": 12,
    "suplemento_membros": 150,
    "suplemento_viagens": 100,
}
_NON_NULLABLE_COLUMNS = {
    "contentores": ["idcontentor"],
    "barco_extratos": ["dataextracao", "idbarco"],
}


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def generate_row(table_name):
        def generate_value(column, data_type):
            if rng.random() < 0.08 and column not in _NON_NULLABLE_COLUMNS.get(
                table_name, ()
            ):
                return None
            return rng.choice(
                _VALUES_BY_COLUMN.get(column)
                or _VALUES_BY_TYPE.get(data_type, _AMOUNTS)
            )

        return {
            column: generate_value(column, data_type)
            for column, data_type in INPUT_TABLES[table_name].columns.items()
        }

    def generate_keyed_rows(table_name, keys):
        return [
            {
                **generate_row(table_name),
                next(iter(INPUT_TABLES[table_name].columns)): key,
            }
            for key in keys
        ]

    def generate_feed_overrides():
        values = {
            field: rng.choice([*choices * 4, None])
            for field, choices in _FEED_VALUES.items()
        }
        return {
            **values,
            **(rng.choice(_INVALID_FEED_OVERRIDES) if rng.random() < 0.05 else {}),
        }

    tables = {
        name: [generate_row(name) for _ in range(600)]
        for name in ("taxas", "contentores")
    }
    tables |= {
        name: generate_keyed_rows(name, _IDS[:5] + _IDS[6:])
        for name in ("barco", "condutor", "empresabarco", "localizacao")
    }
    tables |= {
        name: generate_keyed_rows(name, range(row_count))
        for name, row_count in _KEYED_TABLE_ROW_COUNTS.items()
    }
    tables["localizacao"][0] |= {"cidade": "Cais FigFoz", "pais": "PORTUGAL"}
    tables["localizacao"][1] |= {"cidade": "Ana", "pais": "Ana"}
    for ship in tables["barco"][:3]:
        ship["nomebarco"] = "Ana"
    feed_overrides = [generate_feed_overrides() for _ in range(250)]
    tables["historico"] = [
        make_feed_row(3 * n - 9, f"{n // 8}.csv", **rng.choice(feed_overrides))
        for n in range(400)
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    redelivered_voyages = [
        voyage for voyage in tables["viagem"] if 400 <= voyage["idviagem"] < 600
    ]
    tables["viagem_posterior"] = redelivered_voyages + generate_keyed_rows(
        "viagem", [*range(200), *range(800, 1000)]
    )
    tables["viagem_posterior"][-1] |= {"tipoviagem": "new"}
    tables |= {
        f"{name}_posterior": [generate_row(name) for _ in range(300)]
        for name in ("taxas", "contentores")
    }
    return tables
