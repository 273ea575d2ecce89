"""Tests that sketches and samples stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from tests.helpers import query_duckdb, assert_same_rows, collect_tuples
from tillhouse.analytics import sketches
from tillhouse.operators.star import Star
from tillhouse.plans import sampling
from tillhouse.queries import analyses
from tillhouse.queries.workspace import build_landed_star


@pytest.fixture(params=["shop", "chain"])
def tables(request):
    return request.getfixturevalue(request.param), request.getfixturevalue(
        f"{request.param}_db"
    )


def test_approx_unique_buyers_within_error_bounds(spark, tables):
    data_dir, db = tables
    exact_rows = query_duckdb(
        db,
        """SELECT period, grouping(index_group_name) = 1, coalesce(index_group_name, 'ALL'),
                  count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest([strftime(month_start, '%Y-%m'), year || '-Q' || quarter,
                                   year::VARCHAR, 'ALL']) AS period FROM sales)
           GROUP BY period, ROLLUP (index_group_name)""",
    )
    buyer_counts = {row[:4]: row[4] for row in exact_rows}
    estimates = collect_tuples(analyses.approx_unique_buyers(spark, data_dir))
    assert sorted(row[:4] for row in estimates) == sorted(buyer_counts)
    for *key, estimate in estimates:
        assert estimate == pytest.approx(buyer_counts[tuple(key)], rel=0.05, abs=2)


def test_approx_price_quantiles_within_error_bounds(spark, tables):
    data_dir, db = tables
    query = "SELECT year, index_group_name, list(price ORDER BY price) FROM sales GROUP BY ALL"
    prices_by_group = {row[:2]: row[2] for row in query_duckdb(db, query)}
    estimates = sorted(collect_tuples(analyses.approx_price_quantiles(spark, data_dir)))
    assert [row[:3] for row in estimates] == [
        (*group, percentile)
        for group in sorted(prices_by_group)
        for percentile in sketches.PERCENTILES
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[:2], row[4]))
    for year, category, percentile, units, price in estimates:
        prices = prices_by_group[year, category]
        assert units == len(prices) and price in prices
        assert bisect_left(prices, price) <= units * (percentile + 0.5) / 100 + 1
        assert bisect_right(prices, price) >= units * (percentile - 0.5) / 100 - 1


def assert_best_sellers(estimates, exact_units):
    """Check best-seller estimates against ``exact_units``, keyed by (year, quarter, article)."""
    quarter_totals = Counter()
    for key, units in exact_units.items():
        quarter_totals[key[:2]] += units
    heavy_hitters = {
        key
        for key, units in exact_units.items()
        if units >= 0.002 * quarter_totals[key[:2]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:3] for row in estimates}
    for row in estimates:
        units, total = exact_units[row[:3]], quarter_totals[row[:2]]
        assert row[4] == total and units >= 0.001 * total >= abs(row[3] - units)


def test_approx_best_sellers_within_error_bounds(spark, tables):
    data_dir, db = tables
    exact_rows = query_duckdb(
        db, "SELECT year, quarter, article_id, count(*) FROM sales GROUP BY ALL"
    )
    estimates = collect_tuples(analyses.approx_best_sellers(spark, data_dir))
    assert_best_sellers(estimates, {row[:3]: row[3] for row in exact_rows})


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    article_expr = (
        "CASE WHEN id % 500 < 40 THEN id % 500 WHEN id % 1100 = 50 THEN -1 ELSE id END"
    )
    purchases_df = spark.range(400_000).selectExpr(
        f"string({article_expr}) AS article_id", "DATE '2024-01-01' AS transaction_date"
    )
    counts = Counter(purchases_df.toArrow()["article_id"].to_pylist()).items()
    result_df = sketches.best_sellers(
        Star(purchases_df, purchases_df, purchases_df, verified=True)
    )
    assert_best_sellers(
        collect_tuples(result_df),
        {(2024, 1, article_id): n for article_id, n in counts},
    )


def test_stratified_sample_keeps_ten_percent_of_customers_with_all_sales(
    spark, shop, shop_db, warehouse
):
    population = query_duckdb(
        shop_db,
        """SELECT customer_id, age_group, count(price), coalesce(sum(price), 0)::DOUBLE
           FROM customers LEFT JOIN facts USING (customer_id) GROUP BY ALL""",
    )
    sample = collect_tuples(
        sampling.write_customer_sample(warehouse, build_landed_star(spark, shop))
    )
    sampled_ids = {row[0] for row in sample}
    assert_same_rows(sample, [row for row in population if row[0] in sampled_ids])
    assert_same_rows(sample, collect_tuples(analyses.customer_sample(spark, shop)))
    group_sizes = Counter(row[1] for row in population)
    assert Counter(row[1] for row in sample) == {
        group: math.ceil(n / 10) for group, n in group_sizes.items()
    }
    assert warehouse.read(sampling.SAMPLE_SALES_TABLE).count() == sum(
        row[2] for row in sample
    )


def test_sample_is_uniform_and_independent_of_row_order(spark):
    customers_df = spark.range(20_000).selectExpr(
        "string(id) AS customer_id", "'55+' AS age_group"
    )
    sample = sorted(collect_tuples(sampling.sample_customers_by_age(customers_df)))
    assert sample == sorted(
        collect_tuples(sampling.sample_customers_by_age(customers_df.orderBy(rand(1))))
    )
    quartile_counts = Counter(int(customer_id) // 5000 for customer_id, _ in sample)
    assert len(sample) == 2000 and all(
        430 < count < 570 for count in quartile_counts.values()
    )
