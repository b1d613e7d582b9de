"""Read and write history files: UTF-8, semicolon-delimited CSV with a separate header per file.

Spark's CSV source applies one header to a whole folder, and an unclosed quote corrupts the records that follow it.
Files are therefore read as text lines, which can be split across any number of tasks. Multiline records are assembled
only in the files that need it, and records are joined to their file's header to resolve field positions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagemart.functions import records as syntax
from voyagemart.functions.sql import exprs, literal
from voyagemart.operators.ordering import with_running_total
from voyagemart.runtime.files import HadoopFileSystem
from voyagemart.runtime.scratch import Materializer, materialize
from voyagemart.sources.inputs import FEED_FIELDS, REQUIRED_FEED_FIELDS

# A landed folder stores each file's parts under a short id, plus this table of file names and record counts.
_DELIVERIES = "deliveries.parquet"
_DELIVERY_COLUMNS = "delivery string, ficheiro string, start bigint, delivered bigint"
# Prefix of landed records that are Base64-encoded because they would not round-trip as plain text.
_ENCODED_MARKER = r"'\u001a'"

# Identifies an input split, the portion of one file read by one task. ``row`` is consecutive within a split.
_SPLIT_KEY = ["delivery", "part", "split"]


@dataclass(frozen=True)
class HistoryFiles:
    """The parsed contents of a folder of history files.

    ``files`` lists every ``ficheiro`` in the folder, whether it ``was_read``, and its ``missing`` required fields.
    Empty files, subfolders and files that Spark treats as hidden, such as those starting with '_' or '.', are not
    read. ``records`` has ``ficheiro`` and the feed fields as strings, null where empty or absent. A record with an
    unclosed quote has its raw text in ``unclosed``.
    """

    files: DataFrame
    records: DataFrame
    _pieces: DataFrame

    def as_feed(self, materializer: Materializer = materialize) -> DataFrame:
        """Return the records with ``linha``, their starting line number across all files ordered by name.

        Only the per-split summaries are sorted, never the records themselves.
        """
        offsets = with_running_total(
            self._pieces, ["ficheiro", *_SPLIT_KEY], "lines", materializer
        )
        joined = self.records.join(
            offsets.selectExpr(*_SPLIT_KEY, "running_total - last_row AS shift"),
            _SPLIT_KEY,
        )
        return joined.selectExpr(
            "row + shift AS linha", "ficheiro", *FEED_FIELDS, "unclosed"
        )


def land_history_files(
    lines: DataFrame, folder: str, lines_per_part: int = 500_000
) -> None:
    """Write raw lines (``ficheiro``, ``linha``, ``texto``) to a new folder for ``read_history_files``.

    Large files are split into consecutive parts so that they can be written and read in parallel.
    """
    file_stats = lines.groupBy("ficheiro").agg(
        *exprs("min(linha) AS start", "count(*) AS delivered")
    )
    file_stats.selectExpr("md5(ficheiro) AS delivery", "*").write.parquet(
        f"{folder}/{_DELIVERIES}"
    )

    # Unless encoded, a byte order mark at the start of a later part would be dropped on read.
    needs_escape = rf"startswith(texto, {_ENCODED_MARKER}) OR (startswith(texto, '\ufeff') AND linha > start)"
    encoded = rf"{_ENCODED_MARKER} || replace(base64(texto), '\r\n')"
    text_expr = f"IF({needs_escape} OR NOT {syntax.is_single_record('texto')}, {encoded}, texto) AS texto"
    parts = (
        lines.join(_read_deliveries(lines.sparkSession, folder), "ficheiro")
        .selectExpr("delivery", "linha", text_expr)
        .repartitionByRange("delivery", "linha")
        .sortWithinPartitions("delivery", "linha")
        .drop("linha")
    )
    parts.write.option("maxRecordsPerFile", lines_per_part).partitionBy(
        "delivery"
    ).text(f"{folder}/parts")


def read_history_files(
    spark: SparkSession, folder: str, materializer: Materializer = materialize
) -> HistoryFiles:
    """Read a folder of plain files, or the output of ``land_history_files``, in one scan, mapping fields by name.

    For duplicate column names the last is used. Unknown columns, extra fields and empty records are ignored, as are a
    file's leading byte order mark and a record's trailing carriage return. An improperly closed quote ends at the end
    of its line. Raises ``ValueError`` if a landed file's record count differs from the number delivered.
    """
    fs = HadoopFileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"the history folder {folder} does not exist")
    is_landed = fs.exists(f"{folder}/{_DELIVERIES}")
    expected_files, lines = (
        _read_landed_folder(spark, folder)
        if is_landed
        else _read_plain_folder(spark, folder)
    )
    lines = materializer(lines)
    aggregates = (
        "min(row) AS first_row",
        "max(row) AS last_row",
        "count(*) AS lines",
        "any(opens) AS opens",
    )
    splits = materializer(lines.groupBy(*_SPLIT_KEY).agg(*exprs(*aggregates)))

    records = _assemble_records(lines, splits, materializer)
    if is_landed:
        decoded = f"IF(startswith(text, {_ENCODED_MARKER}), string(unbase64(substr(text, 2))), text)"
        records = records.withColumn("text", F.expr(decoded))
    records = records.withColumn(
        "text", F.expr(syntax.strip_trailing_carriage_return("text"))
    )

    layouts = materializer(
        expected_files.join(_parse_file_layouts(records, splits), "delivery", "left")
    )
    if is_landed and (mismatch := layouts.filter("NOT found <=> delivered").first()):
        raise ValueError(
            f"{mismatch.ficheiro} was landed with {mismatch.delivered} records, but has {mismatch.found or 0}"
        )
    null_checks = ", ".join(
        f"IF({field} IS NULL, {literal(field)}, NULL)" for field in REQUIRED_FEED_FIELDS
    )
    missing_expr = f"array_compact(array({null_checks})) AS missing"
    files = layouts.selectExpr(
        "ficheiro", "found IS NOT NULL AS was_read", missing_expr
    )
    return HistoryFiles(
        files, _bind_fields(records, layouts), splits.join(expected_files, "delivery")
    )


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DELIVERY_COLUMNS).parquet(f"{folder}/{_DELIVERIES}")


def _read_landed_folder(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the landed files and their lines. Parts are ordered by the task and file numbers in their names."""
    task_id, file_id = (
        f"bigint(regexp_extract(_metadata.file_name, '{pattern}'))"
        for pattern in ("-([0-9]+)", "([0-9]+)[.]txt")
    )
    delivery_expr = "substring_index(substring_index(_metadata.file_path, '/delivery=', -1), '/', 1)"
    text_df = spark.read.text(f"{folder}/parts", lineSep="\n", recursiveFileLookup=True)
    return _read_deliveries(spark, folder), _select_lines(
        text_df, delivery_expr, f"shiftleft({task_id}, 32) + {file_id}"
    )


def _read_plain_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the full folder listing and the lines of the files that Spark reads."""
    names = F.split(F.lit("/".join(HadoopFileSystem(spark, folder).names(folder))), "/")
    listing = spark.range(1, numPartitions=1).select(
        F.explode(F.array_remove(names, "")).alias("ficheiro")
    )
    name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return listing.selectExpr("*", "ficheiro AS delivery"), _select_lines(
        spark.read.text(folder, lineSep="\n"), name_expr, "0L"
    )


def _select_lines(text_df: DataFrame, delivery_expr: str, part_expr: str) -> DataFrame:
    return text_df.selectExpr(
        f"{delivery_expr} AS delivery",
        f"{part_expr} AS part",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
        "value AS text",
        f"{syntax.has_odd_quotes('value')} AS odd_quotes",
        f"IF(odd_quotes, {syntax.has_unclosed_quote('value')}, NULL) AS opens",
    )


def _assemble_records(
    lines: DataFrame, splits: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each record's ``text`` and start position. Only files that may have multiline records are shuffled."""
    file_key = ["delivery", "part"]
    candidates = splits.filter("opens").select(*file_key)
    if candidates.isEmpty():
        return lines.drop("odd_quotes", "opens")
    # Join lines on the split key to avoid skew: joining on the file key could send a whole file to one task.
    candidates = splits.join(candidates, file_key, "left_semi")
    candidate_lines = lines.join(candidates, _SPLIT_KEY, "left_semi")
    continuations = materializer(_find_split_continuations(candidate_lines, candidates))
    start_split_expr = "IF(row <= overhang_end, start_split, split) AS home"
    merged = materializer(
        _merge_multiline_records(
            candidate_lines.join(continuations, _SPLIT_KEY, "left").selectExpr(
                *lines.columns, start_split_expr
            )
        )
    )
    return (
        lines.join(candidates, _SPLIT_KEY, "left_anti")
        .drop("odd_quotes", "opens")
        .unionByName(merged)
    )


def _find_split_continuations(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the splits whose lines up to row ``overhang_end`` continue a record from the earlier ``start_split``.

    A line with an odd quote count determines whether a quote is open after it, unless it could either close or open
    one, in which case it toggles that state. Each split therefore reduces to one summary row, and only those rows are
    sorted within a file.
    """
    last_reset_expr = f"max(IF(opens AND sound_end, NULL, row)) OVER (PARTITION BY {', '.join(_SPLIT_KEY)}) AS settled"
    aggregates = (
        "min(row) AS first_odd",
        "min_by(sound_end, row) AS sound_end",
        "count(settled) > 0 AS settles",
        "count_if(opens AND row >= coalesce(settled, row)) AS turns",
    )
    summaries = (
        lines.filter("odd_quotes")
        .selectExpr(
            *_SPLIT_KEY, "row", "opens", f"{syntax.closes_quote('text')} AS sound_end"
        )
        .selectExpr("*", last_reset_expr)
        .groupBy(*_SPLIT_KEY)
        .agg(*exprs(*aggregates))
    )
    window = "OVER (PARTITION BY delivery, part ORDER BY split)"
    column_exprs = {
        "chain": f"count_if(settles) {window}",
        "ends_open": "sum(turns) OVER (PARTITION BY delivery, part, chain ORDER BY split) % 2 = 1",
        "starts_open": f"lag(ends_open) {window}",
        "closed": f"coalesce(sound_end, lead(sound_end) IGNORE NULLS {window})",
        "start_split": f"lag(IF(first_odd IS NULL, NULL, split)) IGNORE NULLS {window}",
    }
    splits = splits.join(summaries, _SPLIT_KEY, "left")
    for name, expr in column_exprs.items():
        splits = splits.selectExpr("*", f"{expr} AS {name}")
    end_row_expr = "coalesce(first_odd, last_row) AS overhang_end"
    return splits.filter("starts_open AND closed").selectExpr(
        *_SPLIT_KEY, "start_split", end_row_expr
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines from an unclosed quote through the next line with an odd quote count, if that line closes it.

    A line that could either close or open a quote closes one if it is open, so a run of such lines alternates.
    ``home`` is the split in which a line's record starts, so each ``home`` partition is merged independently.
    """
    window = "OVER (PARTITION BY delivery, part, home ORDER BY split, row)"
    column_exprs = {
        "turn": f"count_if(odd_quotes) {window}",
        "after_open": f"lag(opens) IGNORE NULLS {window}",
        "may_close": f"odd_quotes AND after_open IS TRUE AND {syntax.closes_quote('text')}",
        "closes": f"IF(odd_quotes, (turn - max(IF(odd_quotes AND NOT may_close, turn, 0)) {window}) % 2 = 1, NULL)",
        "continues": f"coalesce(closes, lead(closes) IGNORE NULLS {window}, false)",
        "record": f"count_if(NOT continues) {window}",
    }
    for name, expr in column_exprs.items():
        lines = lines.selectExpr("*", f"{expr} AS {name}")
    return (
        lines.groupBy("delivery", "part", "home", "record")
        .agg(*exprs("sort_array(collect_list(struct(split, row, text))) AS lines"))
        .selectExpr("*", "lines[0] AS first")
        .selectExpr(
            "delivery",
            "part",
            "first.split",
            "first.row",
            r"concat_ws('\n', lines.text) AS text",
        )
    )


def _parse_file_layouts(records: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each file's record count (``found``), ``header_row``, and the last zero-based index of each field."""
    header_rows = splits.groupBy("delivery").agg(
        *exprs("min_by(first_row, struct(part, split)) AS row")
    )
    names = syntax.split_fields(r"regexp_replace(text, '^\ufeff', '')")
    indices = (
        f"int(size(names) - nullif(array_position(names, '{field}'), 0)) AS {field}"
        for field in FEED_FIELDS
    )
    return (
        records.join(header_rows.select("row"), "row", "left_semi")
        .selectExpr("delivery", "row AS header_row", f"reverse({names}) AS names")
        .selectExpr("delivery", "header_row", *indices)
        .join(records.groupBy("delivery").agg(*exprs("count(*) AS found")), "delivery")
    )


def _bind_fields(records: DataFrame, layouts: DataFrame) -> DataFrame:
    values = (f"nullif(get(fields, {field}), '') AS {field}" for field in FEED_FIELDS)
    unclosed_expr = f"IF({syntax.has_unclosed_quote('text')}, text, NULL) AS unclosed"
    return (
        records.join(layouts, "delivery")
        .filter("row != header_row AND text != ''")
        .selectExpr("*", f"{syntax.split_fields('text')} AS fields")
        .selectExpr("ficheiro", *values, unclosed_expr, *_SPLIT_KEY, "row")
    )
