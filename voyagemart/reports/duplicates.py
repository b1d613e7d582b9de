"""Reports on duplicate records, which occur because mart loads use exact matching and never deduplicate."""

from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs
from voyagemart.operators.joins import null_safe_join
from voyagemart.plans import history
from voyagemart.plans.erp import Erp
from voyagemart.runtime.scratch import materialize


def find_cross_source_duplicates(
    erp: Erp, feed: DataFrame, tolerance_days: int = 1
) -> DataFrame:
    """Find history facts that match an ERP fact on ship name and origin, with arrivals within ``tolerance_days``.

    ``idviagem`` is the closest of the ``candidates`` by arrival date, with ties broken by smallest id. ERP facts
    are pre-aggregated to one row per ship, origin and day to avoid join fan-out.
    """
    match_keys = ("nomebarco", "cidade", "pais")
    day_gaps = range(-tolerance_days, tolerance_days + 1)
    # A scalar min per day gap keeps this a hash aggregation; min over a struct would force a sort aggregation.
    min_id_exprs = {
        gap: f"min(idviagem) FILTER (WHERE day_gap = {gap})" for gap in day_gaps
    }
    candidate_structs = ", ".join(
        f"IF({min_id} IS NULL, NULL, struct({abs(gap)} AS distance, {min_id} AS idviagem, {gap} AS day_gap))"
        for gap, min_id in min_id_exprs.items()
    )
    nearest_matches = (
        erp.facts("idviagem", *match_keys, "datacompleta")
        .filter(" AND ".join(f"{column} != ''" for column in match_keys))
        .selectExpr("*", f"explode(sequence({day_gaps[0]}, {day_gaps[-1]})) AS day_gap")
        .groupBy(*match_keys, *exprs("date_add(datacompleta, day_gap) AS datacompleta"))
        .agg(
            *exprs(
                f"array_min(array({candidate_structs})) AS nearest",
                "count(*) AS candidates",
            )
        )
    )
    history_facts = history.validate_feed(feed, erp.rules).filter(history.IS_LOADED)
    return null_safe_join(
        history_facts, nearest_matches, [*match_keys, "datacompleta"], "inner"
    ).selectExpr("linha", "nearest.idviagem", "nearest.day_gap", "candidates")


def find_erp_duplicates(erp: Erp) -> DataFrame:
    """Find ERP facts that duplicate a lower-id fact on ship, skipper, origin and dates, and include their revenue."""
    match_keys = ("idbarco", "idcondutor", "idorigem", "datapartida", "datacompleta")
    facts = materialize(erp.facts("idviagem", *match_keys))
    duplicate_groups = (
        facts.groupBy(*match_keys)
        .agg(*exprs("min(idviagem) AS first_idviagem", "count(*) AS entries"))
        .filter("entries > 1")
    )
    duplicates = null_safe_join(facts, duplicate_groups, match_keys, "inner").filter(
        "idviagem != first_idviagem"
    )
    return erp.measured(duplicates, "receitataxas").selectExpr(
        "idviagem", "first_idviagem", "entries", "receitataxas"
    )


def resolve_skipper_identities(skippers: DataFrame) -> DataFrame:
    """Return each skipper member with its identity group's smallest id (``person_id``) and size.

    Members with the same trimmed, case-insensitive name are linked if their ages are equal, or if they
    are one year apart and have the same certificate. Links only connect equal or adjacent ages, so each
    connected component is a run of consecutive ages within a name (gaps and islands) and can be found
    without pairwise comparison or iteration.
    """
    members = skippers.selectExpr(
        "idcondutor",
        "lower(trim(nomecondutor)) AS name",
        "bigint(idadecondutor) AS age",
        "tipocertificado",
    )
    is_consecutive_age = (
        "lag(age) OVER (PARTITION BY name, tipocertificado ORDER BY age) = age - 1"
    )
    age_groups = (
        members.filter("name != '' AND age IS NOT NULL")
        .groupBy("name", "age", "tipocertificado")
        .agg(*exprs("min(idcondutor) AS first_id", "count(*) AS members"))
        .selectExpr(
            "*", f"tipocertificado IS NOT NULL AND {is_consecutive_age} AS linked"
        )
        .groupBy("name", "age")
        .agg(
            *exprs(
                "min(first_id) AS first_id",
                "sum(members) AS members",
                "count_if(linked) = 0 AS starts_run",
            )
        )
    )
    age_runs = age_groups.selectExpr(
        "*", "count_if(starts_run) OVER (PARTITION BY name ORDER BY age) AS run"
    )
    identity_groups = age_runs.selectExpr(
        "name",
        "age",
        "min(first_id) OVER (PARTITION BY name, run) AS person_id",
        "sum(members) OVER (PARTITION BY name, run) AS group_size",
    )
    return null_safe_join(members, identity_groups, ["name", "age"]).selectExpr(
        "idcondutor",
        "coalesce(person_id, idcondutor) AS person_id",
        "coalesce(group_size, 1) AS group_size",
    )
