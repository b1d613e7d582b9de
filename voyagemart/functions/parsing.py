"""Parsers for the history feed's Portuguese-formatted strings. Each returns null for invalid input.

Spark's casts accept more than the feed allows (tabs, a time after a date), so values are validated
with a regex before casting. The parsers never raise on bad input, whether or not ANSI mode is enabled.
"""

from decimal import Decimal

from voyagemart.functions.sql import literal

_WHOLE_DIGITS, _PLACES = 12, 6
_NUMBER_TYPE = f"decimal({_WHOLE_DIGITS + _PLACES},{_PLACES})"

_INTEGER_PATTERN = literal(r"\A *+[+-]?[0-9]++ *+\z")
_SHORT_NUMBER_PATTERN = literal(
    rf"\A *+[+-]?(?=\.?[0-9])[0-9]{{0,{_WHOLE_DIGITS}}}+(?:\.[0-9]{{0,{_PLACES}}}+)? *+\z"
)
_NUMBER_PATTERN = literal(
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)
_DAY_MONTH_YEAR_PATTERN = literal(r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z")


def parse_integer(text: str) -> str:
    """Parse a 32-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS int), NULL)"


def parse_optional_integer(text: str) -> str:
    """Parse like ``parse_integer``, but default null and empty strings to 0. Space-only strings remain invalid."""
    return f"IF(coalesce({text}, '') = '', 0, {parse_integer(text)})"


def parse_date(text: str) -> str:
    """Parse a valid day/month/year date with 1-2, 1-2 and 4 digits and no surrounding characters."""
    day = f"substring_index({text}, '/', 1)"
    month = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    year = f"substring_index({text}, '/', -1)"
    return f"IF({text} RLIKE {_DAY_MONTH_YEAR_PATTERN}, try_cast(concat_ws('-', {year}, {month}, {day}) AS date), NULL)"


def parse_number(text: str, factor: Decimal = Decimal(1)) -> str:
    """Parse a number with a '.' decimal separator and optional exponent, and multiply it by a positive factor.

    The number must be below 10^12 in magnitude. All input digits are used, and the product is truncated to six or
    more decimal places, so rounding it to fewer places gives the same result as rounding the exact product.
    """
    return (
        f"CASE WHEN {text} RLIKE {_SHORT_NUMBER_PATTERN} THEN try_cast({text} AS {_NUMBER_TYPE}) * {literal(factor)}"
        f" WHEN {text} RLIKE {_NUMBER_PATTERN} THEN {_multiply_long_decimal(text, factor)} END"
    )


def parse_money(text: str, rate: Decimal = Decimal(1)) -> str:
    """Parse an amount like ``1.234,56`` and apply ``rate``. Every '.' separates thousands, so ``12.50`` is 1250."""
    return parse_number(f"replace(replace({text}, '.', ''), ',', '.')", rate)


def parse_weight(text: str) -> str:
    """Parse a weight like ``340,5`` or ``340.5``. Thousands separators are not allowed, so ``1.234,5`` is invalid."""
    return parse_number(f"replace({text}, ',', '.')")


def _multiply_long_decimal(text: str, factor: Decimal) -> str:
    """Multiply the value truncated to six places by ``factor``, adding the carry from the remaining digits."""
    sign, whole, fraction, exponent = (
        f"regexp_extract({text}, {_NUMBER_PATTERN}, {group})" for group in range(1, 5)
    )
    digits = f"trim(LEADING '0' FROM {whole} || {fraction})"
    # Normalize to 0.<digits> * 10^power. A double represents every relevant exponent exactly.
    power = f"length({digits}) - length({fraction}) + coalesce(try_cast({exponent} AS double), 0)"
    parts = f"named_struct('sign', {sign}, 'digits', {digits}, 'power', {power})"

    precision = _WHOLE_DIGITS + _PLACES
    aligned = f"repeat('0', {_WHOLE_DIGITS} - int(n.power)) || n.digits"
    factor_scale = max(-factor.as_tuple().exponent, 0)
    multiplier = int(factor.scaleb(factor_scale))
    trailing_digits = (
        f"reverse(regexp_extract_all(substr({aligned}, {precision + 1}), '.', 0))"
    )
    carry = f"aggregate({trailing_digits}, 0L, (carry, digit) -> (bigint(digit) * {multiplier} + carry) div 10)"
    unscaled = f"CAST(rpad({aligned}, {precision}, '0') AS decimal({precision}, 0)) * {multiplier}BD + {carry}"
    scale = _PLACES + factor_scale
    product = f"CAST(n.sign || ({unscaled}) || 'e-{scale}' AS decimal(38, {scale}))"
    truncates_to_zero = f"n.digits = '' OR n.power < {-_PLACES - len(str(multiplier))}"
    value = f"CASE WHEN {truncates_to_zero} THEN 0 WHEN n.power <= {_WHOLE_DIGITS} THEN {product} END"
    return f"transform(array({parts}), n -> {value})[0]"
