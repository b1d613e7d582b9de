"""Preview parts of the mart that a refresh would publish, without writing the mart."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from voyagemart.functions.sql import union_all
from voyagemart.operators.members import last_id
from voyagemart.plans import history, supplement
from voyagemart.plans.erp import Erp
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.concurrency import map_concurrently
from voyagemart.runtime.scratch import Materializer, checkpoint
from voyagemart.schema import DIMENSIONS, MEASURES, SOURCES, Dimension, Tables
from voyagemart.sources.inputs import FACT_STATEMENTS, FEED, MEMBER_STATEMENTS


class MartPreview:
    """Members and facts with the ids that the loads would assign, each tagged with its ``source``.

    Only the requested dimensions and measures are computed. The feed is treated as a single batch and no
    file is rejected, even under legacy rules. The supplement is excluded if ``with_supplement`` is false.
    """

    def __init__(
        self,
        inputs: Tables,
        rules: LoadRules = DEFAULT_RULES,
        with_supplement: bool = True,
        keep: Materializer = checkpoint,
    ):
        self._inputs = inputs
        self._rules = rules
        self._with_supplement = with_supplement
        self._keep = keep
        self._erp = Erp(inputs, rules, keep)
        self._judged = history.validate_feed(inputs[FEED.name], rules)
        self._named: dict[Dimension, history.FeedMembers] = {}

    def feed_members(self, dimension: Dimension) -> history.FeedMembers:
        """Return the feed's members of a dimension, matched against the ERP members."""
        if dimension not in self._named:
            erp_members = self._erp.members(dimension)
            self._named[dimension] = history.FeedMembers(
                self._judged,
                dimension,
                erp_members,
                last_id(erp_members, dimension),
                self._rules,
                self._keep,
            )
        return self._named[dimension]

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the union of a dimension's members from all sources."""
        by_source = {"erp": self._erp.members(dimension)}
        if dimension in history.FEED_DIMENSIONS:
            by_source["history"] = self.feed_members(dimension).new()
        elif dimension in self._placeholders.new:
            by_source["history"] = self._placeholders.new[dimension]
        if self._with_supplement:
            statements = supplement.filter_statements_by_dimension(
                self._inputs[MEMBER_STATEMENTS.name], dimension
            )
            existing_members = {dimension.name: union_all(by_source.values())}
            validated = supplement.validate_member_statements(
                statements, existing_members, [dimension]
            )
            by_source["supplement"] = supplement.get_loaded_members(
                validated, dimension
            )
        return union_all(
            df.selectExpr(*dimension.columns, f"'{source}' AS source")
            for source, df in by_source.items()
        )

    def dimensions(
        self, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> dict[str, DataFrame]:
        """Return the members of the given dimensions, keyed by table name."""
        self._name_members(dimensions)
        return {dimension.name: self.members(dimension) for dimension in dimensions}

    def facts(
        self,
        measures: Sequence[str] = tuple(MEASURES),
        dimensions: Sequence[Dimension] = (),
    ) -> DataFrame:
        """Return facts from all sources, including duplicates, with the given measures and dimension foreign keys."""
        keys = [dimension.foreign_key for dimension in dimensions]
        erp_facts = self._erp.facts(
            *measures, *(dimension.key for dimension in dimensions)
        ).toDF(*measures, *keys)
        placeholder_ids = {
            dim: self._placeholders.ids[dim]
            for dim in dimensions
            if dim in history.PLACEHOLDERS
        }
        fact_dfs = [
            erp_facts,
            history.history_facts(
                self._judged, self._name_members(dimensions), placeholder_ids
            ),
        ]
        if self._with_supplement:
            validated = supplement.validate_fact_statements(
                self._inputs[FACT_STATEMENTS.name]
            )
            fact_dfs.append(supplement.supplement_facts(validated))
        return union_all(
            df.selectExpr(*measures, *keys, f"'{source}' AS source")
            for source, df in zip(SOURCES, fact_dfs)
        )

    @cached_property
    def _placeholders(self) -> history.Placeholders:
        return history.Placeholders(self._erp.dimensions(tuple(history.PLACEHOLDERS)))

    def _name_members(
        self, dimensions: Sequence[Dimension]
    ) -> list[history.FeedMembers]:
        feed_dimensions = [
            dimension
            for dimension in dimensions
            if dimension in history.FEED_DIMENSIONS
        ]
        return map_concurrently(
            self._judged.sparkSession, self.feed_members, feed_dimensions
        )
