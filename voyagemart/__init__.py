"""A PySpark star schema of ship voyages arriving at a single port, with load jobs, an OLAP cube and reports."""

from voyagemart.rules import LoadRules
from voyagemart.runtime.session import build_session

__all__ = ["LoadRules", "build_session"]
