"""Star schema views that join facts to their dimensions for the cube and reports."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.operators.integrity import with_orphan_count
from voyagemart.schema import DIMENSIONS, FACT, Dimension, Tables


class Star(Protocol):
    """A queryable star schema, implemented by ``MartStar``, ``FlatStar`` and the live ``Erp``."""

    def facts(self, *columns: str, where: str | None = None) -> DataFrame:
        """Return one row per fact with the requested measures, dimension columns, ``idviagem`` or ``datapartida``.

        ``where`` is a predicate on the requested dimension columns.
        """


@dataclass(frozen=True)
class MartStar:
    """A star schema backed by mart tables. ``idviagem`` is the fact's primary key, unique across sources.

    Only dimensions with a requested column are joined. The joins are inner, so facts with no match in
    one of them are dropped. ``left_out`` returns those orphan facts.
    """

    mart: Tables
    _joined: set[Dimension] = field(default_factory=set, init=False)

    def facts(self, *columns: str, where: str | None = None) -> DataFrame:
        derived_exprs = {
            "idviagem": FACT.key,
            "datapartida": "date_sub(datacompleta, numdias)",
        }
        required_columns = {
            "datacompleta" if column == "datapartida" else column for column in columns
        }
        facts = self.mart[FACT.name]
        for dimension in DIMENSIONS:
            if required_columns & dimension.columns.keys():
                self._joined.add(dimension)
                members = self.mart[dimension.name].selectExpr(*dimension.columns)
                facts = facts.join(
                    members, F.expr(f"{dimension.foreign_key} = {dimension.key}")
                )
        filtered = facts.filter(where or "true")
        return filtered.selectExpr(
            *(f"{derived_exprs.get(column, column)} AS {column}" for column in columns)
        )

    def left_out(self) -> FlatStar:
        """Return facts with an orphan foreign key to any dimension that ``facts`` has joined so far."""
        joined_dims = [
            dimension for dimension in DIMENSIONS if dimension in self._joined
        ]
        return FlatStar(
            with_orphan_count(self.mart[FACT.name], self.mart, joined_dims).filter(
                "orphan_keys > 0"
            )
        )


@dataclass(frozen=True)
class FlatStar:
    """Denormalized facts, so that several reports can share a single pass over the dimensions."""

    rows: DataFrame

    def facts(self, *columns: str, where: str | None = None) -> DataFrame:
        return self.rows.filter(where or "true").selectExpr(*columns)
