"""Tests for the raw history file reader against Python's csv module. The malformed files are synthetic."""

import csv
import io
import random
from collections import defaultdict

import pytest

from tests.small_port import make_feed_row
from tests.support import (
    MULTI_PARTITION_CONF,
    to_multiset,
    create_df,
    open_duckdb,
    collect_sorted_rows,
    settings,
    write_inputs,
)
from voyagemart.jobs.history import FILE_INGESTION_LOG, ingest_history_files
from voyagemart.jobs.load import LoadFailed
from voyagemart.queries.history import history_csv_file_load, history_csv_read
from voyagemart.queries.mart_sql import FEED
from voyagemart.runtime.scratch import checkpoint, materialize
from voyagemart.sources.history_files import land_history_files, read_history_files
from voyagemart.sources.inputs import FEED_FIELDS, FEED_TEXT, REQUIRED_FEED_FIELDS

EDGE_CASE_FILES = {
    "quotes.csv": [
        '\ufeff"peso";"sexo";"taxa"\r',
        '"a;b";"say ""hi""";"two\nlines"\r',
        '"x\r\n\n""y";"";back\\slash\\',
        '1;2;3;"surplus\n""field""";5',
    ],
    "blanks.csv": [
        "peso;sexo",
        "",
        "\r",
        ";",
        ";\r",
        "  ",
        " a ; b ",
        "short\r",
        "#1;null",
        "peso;sexo",
        "a;b",
        "a;b",
    ],
    "repeated names.csv": ["peso;;Peso;peso;sexo \r", "1;2;3;4;5\r", "1;2"],
    "_hidden/ç=%41*.csv": ['"free;""text""";peso', "x;1"],
    "wide.csv": [
        ";".join([*(f"extra{n}" for n in range(70)), "peso"]),
        ";" * 70 + "9" * 5000,
    ],
    "no names.csv": ["a;b", "peso;sexo", "1;2"],
    "empty header.csv": ["", "peso", "1"],
    "": ["peso", "nameless"],
    "007": ["peso"],
    "returns.csv": ["taxa;sexo;peso", '1;x;"a\r"', '2;"b\r";', '3;"c\r"\r'],
    "lone quotes.csv": [
        "peso;sexo",
        '"\n";"\n;\n"',
        '"\n"',
        '"a\nb";"c\nd"',
        '5" wide;x',
    ],
    "marks.csv": ["peso", "a", "b", "\ufeffc", "\ufeffd", "\ufeffe", "\x1af"],
    "ç" * 300: ["peso", "long name"],
}


def read_with_python(files):
    """Return the headers by file name and all records as (file name, *feed fields) tuples."""
    headers, records = {}, []
    for name, lines in files.items():
        header, *rows = csv.reader(
            io.StringIO("\n".join(lines).removeprefix("\ufeff"), newline=""),
            delimiter=";",
        )
        headers[name] = header
        for row in filter(None, rows):
            values = dict(zip(header, row + [""] * len(header)))
            records.append(
                (name, *(values.get(field) or None for field in FEED_FIELDS))
            )
    return headers, records


def assert_round_trip(spark, tmp_path, files, lines_per_part):
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    landing_dir = str(tmp_path / "landed")
    land_history_files(
        create_df(spark, FEED_TEXT, [(n, *line) for n, line in enumerate(lines)]),
        landing_dir,
        lines_per_part,
    )
    result = read_history_files(spark, landing_dir)
    assert to_multiset(
        result.records.select("ficheiro", *FEED_FIELDS).collect()
    ) == to_multiset(read_with_python(files)[1])
    assert collect_sorted_rows(result.files, "ficheiro") == sorted(zip(files))


@pytest.fixture(scope="module")
def delivered(larger_sql):
    files = defaultdict(list)
    for name, text in larger_sql.sql(
        "SELECT ficheiro, texto FROM historico_csv ORDER BY linha"
    ).fetchall():
        files[name].append(text)
    return read_with_python(files)


@pytest.mark.parametrize("lines_per_part", [3, 1000])
@pytest.mark.parametrize(
    "header", ["note;peso", '"two\nlines";peso'], ids=["plain", "header spans lines"]
)
def test_edge_case_files_round_trip_regardless_of_part_size(
    spark, tmp_path, header, lines_per_part
):
    assert_round_trip(
        spark,
        tmp_path,
        {**EDGE_CASE_FILES, "notes.csv": [header, "x;1"]},
        lines_per_part,
    )


@pytest.mark.parametrize(
    "line_breaks",
    [[], ["\n", "\r\n", "\ra"]],
    ids=["single lines", "records span lines"],
)
def test_random_well_formed_files_round_trip(spark, tmp_path, line_breaks):
    rng = random.Random(3)
    tokens = ["a", "é", " ", "\t", "\\", "#", "'", ",", ";", '"', *line_breaks]

    def random_field():
        text = "".join(rng.choices(tokens, k=rng.randrange(5)))
        is_unquoted = (
            not set(text) & set(';"\r\n')
            and (text.strip() or not text)
            and rng.random() < 0.7
        )
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    def random_file_lines():
        records = [
            rng.choices(FEED_FIELDS, k=4),
            *([random_field() for _ in range(rng.randrange(9))] for _ in range(400)),
        ]
        return [";".join(fields) + rng.choice(["", "\r"]) for fields in records]

    assert_round_trip(
        spark,
        tmp_path,
        {f"{n}.csv": random_file_lines() for n in range(10)},
        lines_per_part=1000,
    )


def test_empty_input_yields_no_files(spark, tmp_path):
    assert_round_trip(spark, tmp_path, {}, lines_per_part=1000)


def test_history_csv_read_matches_python_csv(spark, larger_data_dir, delivered):
    assert to_multiset(
        history_csv_read(spark, larger_data_dir).collect()
    ) == to_multiset(delivered[1])


def test_file_load_totals_match_duckdb(spark, larger_data_dir, delivered, tmp_path):
    headers, records = delivered
    conn = open_duckdb(
        write_inputs(
            tmp_path, {"historico": [(n, *record) for n, record in enumerate(records)]}
        )
    )
    measures = ("1", "receitataxas", "numcontentores", "teutotal", "numdias")
    sum_exprs = ", ".join(
        f"sum(if(outcome = 'loaded', {measure}, 0))" for measure in measures
    )
    totals = conn.sql(
        f"WITH {FEED} SELECT ficheiro, count(*), count_if(outcome LIKE 'bad%'), {sum_exprs} FROM judged GROUP BY 1"
    )
    totals_by_file = defaultdict(
        lambda: [0] * 7, {name: values for name, *values in totals.fetchall()}
    )
    assert to_multiset(
        history_csv_file_load(spark, larger_data_dir).collect()
    ) == to_multiset(
        (
            (name, "loaded", *totals_by_file[name])
            if set(REQUIRED_FEED_FIELDS) <= set(header)
            else (name, "missing_column", totals_by_file[name][0], *[0] * 6)
        )
        for name, header in headers.items()
    )


def test_plain_directory_loads_in_file_order_and_rejects_files_missing_columns(
    mart, tmp_path
):
    def write_csv(name, fields, *rows):
        lines = [fields, *([row[field] for field in fields] for row in rows)]
        (tmp_path / "in" / name).write_bytes(
            "".join(";".join(line) + "\r\n" for line in lines).encode("utf-8-sig")
        )

    (tmp_path / "in").mkdir()
    write_csv(
        "b +1.csv",
        FEED_FIELDS[::-1],
        make_feed_row(0, nomebarco="Second"),
        make_feed_row(0, nomebarco="Third"),
    )
    write_csv(
        "a.csv",
        [*REQUIRED_FEED_FIELDS, "datachegada"],
        make_feed_row(0, nomebarco="First"),
    )
    write_csv("c.csv", FEED_FIELDS[1:], make_feed_row(0, nomebarco="Refused"))
    snapshot = ingest_history_files(mart, str(tmp_path / "in"))
    assert collect_sorted_rows(snapshot["barco"], "idbarco", "nomebarco") == [
        (1, "First"),
        (2, "Second"),
        (3, "Third"),
    ]
    assert collect_sorted_rows(snapshot["viagens"], "idviagens", "receitataxas") == [
        (1, "0.00"),
        (2, "1061.72"),
        (3, "1061.72"),
    ]
    assert collect_sorted_rows(snapshot["quarantine"], "source_file", "reason") == [
        ("c.csv", "missing_column")
    ]
    assert collect_sorted_rows(
        snapshot.read(FILE_INGESTION_LOG), "ficheiro", "missing", "records"
    ) == [
        ("a.csv", [], 1),
        ("b +1.csv", [], 2),
        ("c.csv", ["cidade_origem"], 1),
    ]


def test_large_file_of_single_line_records_is_split_and_preserves_order(
    spark, tmp_path
):
    lines = [
        '\ufeff"peso";sexo\r',
        "\r",
        *(f'{n};"a;""{n}"""\r' if n % 2 else f"{n}\r" for n in range(3000)),
    ]
    (tmp_path / "large.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "spanning.csv").write_bytes(b'peso\n\n"two\nlines"')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        result = read_history_files(spark, str(tmp_path))
        assert (
            result.records.filter("ficheiro = 'large.csv'")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 5
        )
        *single_line_rows, multiline_row = collect_sorted_rows(
            result.as_feed().drop("unclosed")
        )
    assert single_line_rows == [
        (line_number, *record)
        for line_number, record in enumerate(
            read_with_python({"large.csv": lines})[1], 3
        )
    ]
    assert (multiline_row[0], multiline_row[-1]) == (3005, "two\nlines")


def test_reads_multiline_records_across_split_boundaries(spark, tmp_path):
    lines = [
        "peso;sexo",
        *(f'{n};"' + "looks;sound\n" * (n % 40) + '"' for n in range(200)),
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual = (
            read_history_files(spark, str(tmp_path))
            .records.select("ficheiro", *FEED_FIELDS)
            .collect()
        )
    assert to_multiset(actual) == to_multiset(read_with_python({"a.csv": lines})[1])


@pytest.mark.parametrize(
    "every", [3000, 1], ids=["one line break", "a line break in each record"]
)
def test_plain_file_with_quoted_newlines_is_read_in_parallel(spark, tmp_path, every):
    lines = [
        "peso;sexo",
        *(f"{n};one line" if n % every else f'{n};"two\nlines"' for n in range(3000)),
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    rows_per_partition = []

    def track_and_materialize(df):
        rows_per_partition.extend(
            to_multiset(df.selectExpr("spark_partition_id()").collect()).values()
        )
        return materialize(df)

    with settings(
        spark, {**MULTI_PARTITION_CONF, "spark.sql.files.maxPartitionBytes": "2k"}
    ):
        actual = (
            read_history_files(spark, str(tmp_path), track_and_materialize)
            .records.select("ficheiro", *FEED_FIELDS)
            .collect()
        )
    assert to_multiset(actual) == to_multiset(read_with_python({"a.csv": lines})[1])
    assert max(rows_per_partition) < len(lines) / 2


def test_malformed_quotes_parse_consistently_across_split_sizes(spark, tmp_path):
    # Synthetic corruption: lines that open a quoted field, close one, could do both, or do neither validly.
    rng = random.Random(5)
    line_patterns = [
        '1;"open',
        'shut";2',
        '"',
        '";"x";"',
        'a";"b";"',
        '5" wide;x',
        '"a"b;"c',
        "",
        "plain;line\n" * 9 + "x",
    ]
    for name, weights in {
        "a.csv": None,
        "b.csv": [1, 1, 60, 20, 1, 1, 1, 1, 2],
    }.items():
        (tmp_path / name).write_bytes(
            "\n".join(
                ["peso;sexo", *rng.choices(line_patterns, weights, k=150)]
            ).encode()
        )
    unsplit_rows = collect_sorted_rows(
        read_history_files(spark, str(tmp_path)).as_feed()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        result = read_history_files(spark, str(tmp_path), checkpoint)
    assert collect_sorted_rows(result.as_feed()) == unsplit_rows


@pytest.mark.parametrize(
    "lines_per_part", [None, 7, 1000], ids=["plain", "small parts", "one part"]
)
def test_unclosed_quote_quarantines_only_the_affected_record(
    spark, mart, tmp_path, lines_per_part
):
    valid_line = ";".join(make_feed_row(0)[field] for field in FEED_FIELDS)
    lines = [
        ";".join(FEED_FIELDS),
        valid_line,
        'Vigo;"open',
        *[valid_line, valid_line.replace("Aurora", '"Au\nrora"')] * 10,
    ]
    input_dir = tmp_path / "in"
    if lines_per_part:
        sparse_id_rows = [(n * 10**12, "a.csv", line) for n, line in enumerate(lines)]
        land_history_files(
            create_df(spark, FEED_TEXT, sparse_id_rows), str(input_dir), lines_per_part
        )
        assert len(list(input_dir.glob("parts/*/*.txt"))) == -(
            -len(lines) // lines_per_part
        )
    else:
        input_dir.mkdir()
        (input_dir / "a.csv").write_bytes("\n".join(lines).encode())
    snapshot = ingest_history_files(mart, str(input_dir))
    assert collect_sorted_rows(snapshot["viagens"], "source_id") == [
        (line_number,) for line_number in range(2, 34) if line_number % 3
    ]
    rejected_rows = collect_sorted_rows(
        snapshot["quarantine"],
        "source_id",
        "reason",
        "get_json_object(record, '$.texto')",
    )
    assert rejected_rows == [(3, "unclosed_quote", 'Vigo;"open')]
    assert collect_sorted_rows(
        snapshot.read(FILE_INGESTION_LOG), "status", "records"
    ) == [("loaded", 22)]


def test_paths_skipped_by_spark_appear_in_ingestion_log(mart, tmp_path, caplog):
    (tmp_path / "in" / "old").mkdir(parents=True)
    for name, text in {
        "_2019.csv": "peso\n1",
        ".2020.csv": "peso\n1",
        "empty.csv": "",
    }.items():
        (tmp_path / "in" / name).write_text(text)
    log_entries = collect_sorted_rows(
        ingest_history_files(mart, str(tmp_path / "in")).read(FILE_INGESTION_LOG),
        "ficheiro",
        "status",
    )
    assert log_entries == [
        (name, "not_read") for name in (".2020.csv", "_2019.csv", "empty.csv", "old")
    ]
    assert "'not_read': 4" in caplog.text


def test_missing_part_file_fails_record_count_check(spark, tmp_path):
    land_history_files(
        create_df(spark, FEED_TEXT, [(n, "a.csv", "peso") for n in range(6)]),
        str(tmp_path / "in"),
        2,
    )
    max(tmp_path.glob("in/parts/*/*.txt")).unlink()
    with pytest.raises(ValueError, match="a.csv was landed with 6 records, but has 4"):
        read_history_files(spark, str(tmp_path / "in"))


def test_missing_directory_raises_load_failed(mart, tmp_path):
    with pytest.raises(LoadFailed, match="history folder .* does not exist"):
        ingest_history_files(mart, str(tmp_path / "absent"))
