"""A port dataset small enough to verify by hand. All data is synthetic, and malformed values are intentional."""

from voyagemart.sources.inputs import FEED_FIELDS


def make_feed_row(linha, ficheiro="a.csv", **changes):
    """Build a valid history feed row that references existing ERP dimension members, then apply ``changes``."""
    base_fields = "Vigo;Espanha;FigueiraDaFoz;Portugal;Alex Costa;45;U;Classe A;Aurora;Porta-contentores;800"
    values = f"{base_fields};27/06/2024;30/06/2024;1.234,56;12;340,5".split(";")
    return {
        "linha": linha,
        "ficheiro": ficheiro,
        **dict(zip(FEED_FIELDS, values, strict=True)),
        **changes,
    }


_BOREAL = {
    "cidade_origem": "Bilbau",
    "sexo": "F",
    "nomebarco": "Boreal",
    "tipobarco": "Graneleiro",
}
_CIRRO = {
    "cidade_origem": "Brest",
    "pais_origem": "Franca",
    "nomecondutor": "Sam Reis",
    "nomebarco": "Cirro",
}
_UNPARSEABLE_FIELDS = {
    "datapartida": None,
    "taxa": "12.50",
    "numerocontentares": "x",
    "peso": "1.234,5",
}
_REVERSED_DATE_FIELDS = {
    "datapartida": "05/08/2024",
    "taxa": "n/a",
    "numerocontentares": "4",
    "peso": "7.25",
}

TABLES = {
    "localizacao": [
        (1, "Vigo", "Espanha"),
        (2, "Roterdao", "Holanda"),
        (3, "Hamburgo", None),
        (10, "figfoz", "Portugal"),
        (11, "FigFoz Norte", "portugal"),
        (12, "figfóz", "Portugal"),
    ],
    "empresabarco": [(1, "Mar Azul", "Portugal", "geral@example.com")],
    "barco": [
        (1, "Aurora", "120.455", "Portugal", "Porta-contentores", 800, 1),
        (2, "Boreal", None, "Espanha", "Graneleiro", 0, 1),
    ],
    "condutor": [(1, "Alex Costa", 45, "Classe A")],
    "viagem": [
        (1, "concluida", "carga", "2024-06-25", "2024-06-30", 1, 1, 1, 10),
        (2, "CONCLUIDA", "mista", "2024-06-28", "2024-07-01", 2, 1, 2, 11),
        (3, "cancelada", "lastro", "2024-07-02", None, 1, 1, 3, 10),
        (4, "concluida", "carga", "2024-07-03", "2024-07-05", 1, 1, 1, 12),
        (5, "concluida", "carga", "2024-07-03", None, 1, 77, 1, 10),
    ],
    "taxas": [(1, "100.00"), (1, "50.00"), (4, "999.00"), (None, "5.00")],
    "contentores": [(1, 1, "10.00"), (2, 1, "20.00"), (2, 1, "30.50"), (4, 99, None)],
    "historico": [
        make_feed_row(1),
        make_feed_row(
            2,
            capacidadeteu="",
            datachegada="2/8/2024",
            **_BOREAL,
            **_UNPARSEABLE_FIELDS,
        ),
        make_feed_row(3, datachegada="31/02/2024", **_CIRRO),
        make_feed_row(4, cidade_destino="figueiradafoz", idadecondutor="abc"),
        make_feed_row(
            5,
            capacidadeteu="0",
            datachegada="02/08/2024",
            **_BOREAL,
            **_REVERSED_DATE_FIELDS,
        ),
        make_feed_row(6, "b.csv", idadecondutor="45.0", nomebarco="Duna"),
        make_feed_row(7, "b.csv", taxa="100"),
    ],
    "suplemento_membros": [
        {
            "instrucao": 1,
            "tabela": "barco",
            "idbarco": 3,
            "nomebarco": "Taken by the feed",
        },
        {"instrucao": 2, "tabela": "barco", "idbarco": 50, "nomebarco": "x" * 21},
        {
            "instrucao": 3,
            "tabela": "barco",
            "idbarco": 50,
            "nomebarco": "é" * 20,
            "sexo": "not a ship's",
        },
        {"instrucao": 4, "tabela": "barco", "idbarco": 50, "nomebarco": "Too late"},
        {"instrucao": 5, "tabela": "condutor", "idbarco": 51},
        {"instrucao": 6, "idbarco": 52},
    ],
    "suplemento_viagens": [
        (1, "10.00", 1, None, 2, None, 1, 2, 1, 1, 1, 50),
        (2, "20.00", 1, "1.00", 1, 1, 1, 2, 1, 1, None, 1),
        (3, "-100000000.00", 1, "1.00", 1, 1, 1, 2, 1, 1, 1, 1),
        (4, "40.00", 1, "1.00", 1, 1, 1, 2, 1, 1, 1, 99),
    ],
}
