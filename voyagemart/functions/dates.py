"""Calendar attributes of a date."""


def calendar_parts(date_expr: str) -> dict[str, str]:
    """Return half-year, year, month and day-of-month expressions, keyed by date dimension column."""
    return {
        "semestre": f"int((month({date_expr}) + 5) div 6)",
        "ano": f"year({date_expr})",
        "mes": f"month({date_expr})",
        "dia": f"day({date_expr})",
    }


def calendar_columns(date_expr: str) -> list[str]:
    """Return ``calendar_parts`` as aliased expressions."""
    return [f"{expr} AS {name}" for name, expr in calendar_parts(date_expr).items()]


def duration_days(arrival: str, departure: str) -> str:
    """Return the voyage duration in days: negative if arrival precedes departure, null if either is null."""
    return f"datediff({arrival}, {departure})"


def iso_date_key(date_expr: str) -> str:
    """Format a date as a YYYY-MM-DD string."""
    return f"string({date_expr})"
