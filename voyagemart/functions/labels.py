"""Display names of dimension members."""


def port_label(city: str, country: str) -> str:
    """Build the label ``Porto - <city> - <country>`` without trimming. Return null if either input is null."""
    return f"concat('Porto - ', {city}, ' - ', {country})"
