"""Configurable business rules for a load."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class LoadRules:
    """Rules for selecting voyages and converting their fees to revenue.

    The two sources spell the port differently, so each has its own substring that the destination city
    must contain. Matching is case-insensitive for the ERP and case-sensitive for the feed.

    ``legacy`` reproduces figures published before three bugs were fixed: the join between fees and
    containers fans out, history origins are looked up by bare city name and so are inserted as
    duplicates, and a single invalid age or capacity rejects its entire history file.
    """

    erp_port_city: str = "figfoz"
    feed_port_city: str = "Figueira"
    port_country: str = "Portugal"
    completed_status: str = "concluida"
    eur_per_usd: Decimal = Decimal("0.86")
    legacy: bool = False


DEFAULT_RULES = LoadRules()
LEGACY_RULES = LoadRules(legacy=True)
