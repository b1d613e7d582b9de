"""Parsing of semicolon-delimited CSV records. Double-quoted fields may contain ';', line breaks and doubled quotes."""

from voyagemart.functions.sql import literal

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
# A quote that does not start a field is treated as a literal character, except in the strict pattern.
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"[^;]*+|[^";][^;]*+)?+'
_STRICT_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^";\n]*+)'

_UNCLOSED_QUOTE_PATTERN = literal(
    rf'\A(?:{_FIELD_PATTERN};)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_CLOSING_QUOTE_PATTERN = literal(
    rf'\A{_QUOTED_CONTENT_PATTERN}"(?:;{_FIELD_PATTERN})*+\r?\z'
)
_VALID_RECORD_PATTERN = literal(
    rf"\A{_STRICT_FIELD_PATTERN}(?:;{_STRICT_FIELD_PATTERN})*+\r?\z"
)
_NEXT_FIELD_PATTERN = literal(f'("{_QUOTED_CONTENT_PATTERN}"[^;]*+|[^;]*+);')


def has_odd_quotes(text: str) -> str:
    """Return a predicate for an odd number of quotes, as in the first and last lines of a multiline record."""
    return f"""(octet_length({text}) - octet_length(replace({text}, '"'))) % 2 = 1"""


def has_unclosed_quote(text: str) -> str:
    """Return a predicate for text that ends inside a quoted field when parsed as a record."""
    return f"""(contains({text}, '"') AND {text} RLIKE {_UNCLOSED_QUOTE_PATTERN})"""


def closes_quote(line: str) -> str:
    """Return a predicate for a line that validly terminates a record with an unclosed quote."""
    return f"{line} RLIKE {_CLOSING_QUOTE_PATTERN}"


def is_single_record(text: str) -> str:
    """Return a predicate for text that parses as exactly one record, regardless of the surrounding lines."""
    return rf"IF(contains({text}, '\n'), {text} RLIKE {_VALID_RECORD_PATTERN}, NOT {has_unclosed_quote(text)})"


def strip_trailing_carriage_return(text: str) -> str:
    """Remove the record's trailing carriage return, if present."""
    return rf"IF(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


def split_fields(text: str) -> str:
    """Split a record into an array of unquoted fields."""
    is_quoted = """startswith(field, '"') AND endswith(field, '"') AND field != '"'"""
    unquoted = f"""IF({is_quoted}, replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    quote_aware_split = f"transform(regexp_extract_all({text} || ';', {_NEXT_FIELD_PATTERN}), field -> {unquoted})"
    return f"""IF(contains({text}, '"'), {quote_aware_split}, split({text}, ';'))"""
