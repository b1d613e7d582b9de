"""Compare sketch-based reports with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from voyagemart.queries import reports
from voyagemart.queries.mart_sql import ERP, FEED
from voyagemart.reports.estimates import estimate_frequent_ships


def assert_frequent_items(result_df, exact_counts, min_share):
    total = exact_counts.total()
    rows_by_name = {row.nomebarco: row for row in result_df.collect()}
    assert {
        name for name, count in exact_counts.items() if count >= min_share * total
    } <= rows_by_name.keys()
    for name, row in rows_by_name.items():
        assert exact_counts[name] >= min_share / 2 * total
        assert abs(row.estimated_rows - exact_counts[name]) <= min_share / 4 * total
        assert row.total_rows == total


def test_distinct_counts_are_within_five_percent(spark, larger_data_dir, larger_sql):
    exact_rows = larger_sql.sql(
        f"""WITH {ERP}
        SELECT 2 - grouping(ano) - grouping(pais), ano, pais, count(DISTINCT idviagem),
               count(DISTINCT idbarco), count(DISTINCT idcondutor), count(DISTINCT idcontentor)
        FROM fact LEFT JOIN contentores ON viagem_idviagem = idviagem GROUP BY ROLLUP (ano, pais)"""
    ).fetchall()
    estimates = {
        row[:4]: row[4:]
        for row in reports.approx_distinct_fleet(spark, larger_data_dir).collect()
    }
    assert estimates.keys() == {row[:4] for row in exact_rows}
    for row in exact_rows:
        for estimate, count in zip(estimates[row[:4]], row[4:], strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_weight_quantiles_are_observed_values_within_rank_tolerance(
    spark, larger_data_dir, larger_sql
):
    exact_rows = larger_sql.sql(
        f"""WITH {ERP}
        SELECT tipoviagem, list(pesocontentor ORDER BY pesocontentor)
        FROM fact JOIN contentores ON viagem_idviagem = idviagem WHERE pesocontentor IS NOT NULL GROUP BY 1"""
    ).fetchall()
    estimates = {
        row[0]: row
        for row in reports.approx_container_weight_quantiles(
            spark, larger_data_dir
        ).collect()
    }
    assert len(estimates) == len(exact_rows)
    for voyage_type, weights in exact_rows:
        row, rank_tolerance = estimates[voyage_type], 0.002 * len(weights) + 1
        assert (row.weighed, row.min_weight, row.max_weight) == (
            len(weights),
            weights[0],
            weights[-1],
        )
        for quantile, weight in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(weights, weight) + 1
            max_rank = bisect_right(weights, weight)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(weights)
                <= max_rank + rank_tolerance
            )


def test_frequent_ships_in_feed_are_within_error_bounds(
    spark, larger_data_dir, larger_sql
):
    exact_rows = larger_sql.sql(
        f"WITH {FEED} SELECT nomebarco, count(*) FROM parsed WHERE to_port GROUP BY 1"
    ).fetchall()
    assert_frequent_items(
        reports.approx_frequent_ships(spark, larger_data_dir),
        Counter(dict(exact_rows)),
        0.001,
    )


def test_frequent_ships_with_cardinality_above_sketch_capacity_and_multiple_partition_groups(
    spark,
):
    name_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 50 = 1 THEN 'even' WHEN id < 1000 THEN 'early' ELSE string(id) END"
    feed_df = spark.range(60_000, numPartitions=300).selectExpr(
        f"{name_expr} AS nomebarco",
        "'Figueira' AS cidade_destino",
        "'Portugal' AS pais_destino",
    )
    exact_counts = Counter(row.nomebarco or "" for row in feed_df.collect())
    assert_frequent_items(
        estimate_frequent_ships(feed_df, share=0.01), exact_counts, 0.01
    )


def test_empty_feed_has_no_frequent_ships(port):
    assert (
        estimate_frequent_ships(port["historico"].filter("linha < 0")).collect() == []
    )
