"""Tests that models beat baselines on held-out data, avoid leakage and handle minimal input."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    query_duckdb,
    get_physical_plan,
    make_star,
    make_source_df,
    collect_tuples,
)
from tillhouse.models.clustering import cluster_customers
from tillhouse.models.demand import forecast_department_demand
from tillhouse.models.product_groups import classify_product_group
from tillhouse.models.recommender import recommend_articles
from tillhouse.models.repeat_purchase import predict_repeat_purchase
from tillhouse.models.sales_channel import infer_sales_channel
from tillhouse.operators.star import build_dimension
from tillhouse.schemas import ARTICLES

SALES_WITH_DAYS_AGO_SQL = "(SELECT *, max(transaction_date) OVER () - transaction_date AS days_ago FROM sales)"

# Early purchases including a duplicate row, a much later refund, and a row with an invalid date.
SAMPLE_SALES = [
    ("2024-01-01", "a", "1", "0.1", "1"),
    ("2024-01-01", "a", "1", "0.1", "1"),
    ("2024-01-01", "b", "2", "0", None),
    ("2024-06-05", "a", "2", "-0.1", "2"),
    ("never", "a", "1", "0.1", "1"),
]


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def drop_recent_sales(days, star, db):
    """Drop the last ``days`` days of sales, keeping the final day because it sets the cutoff."""
    ((max_date,),) = query_duckdb(db, "SELECT max(transaction_date) FROM facts")
    date_col = col("transaction_date")
    return star.where((date_col <= max_date - timedelta(days)) | (date_col == max_date))


def test_recommendations_are_ranked_without_shuffle(spark):
    plan = get_physical_plan(recommend_articles(make_star(spark, SAMPLE_SALES)))
    assert "hashpartitioning(customer_id" not in plan and "Union" not in plan


def test_recommender_ranks_entire_small_catalogue_per_customer(spark):
    recommendations = defaultdict(list)
    for row in sorted(recommend_articles(make_star(spark, SAMPLE_SALES)).collect()):
        recommendations[row.customer_id].append((int(row.article_id), row.hit))
    assert recommendations == {
        "a": [(1, False), (2, True)],
        "b": [(2, False), (1, False)],
    }


@pytest.mark.parametrize("group, guess", [("Hats", "Hats"), (None, None)])
def test_product_group_classifier_handles_one_or_zero_training_classes(
    spark, group, guess
):
    columns = ["article_id", "product_code", "product_group_name", "prod_name"]
    raw_df = make_source_df(
        spark, columns, [("1", "11", group, "Cap"), ("2", "15", "Shoes", "...")]
    )
    predictions_df = classify_product_group(build_dimension(raw_df, ARTICLES))
    assert ("0000000002", "Shoes", guess) in collect_tuples(predictions_df)


def test_product_group_classifier_keeps_rare_terms_in_large_vocabulary(spark):
    common_terms = " ".join(f"w{n}" for n in range(66_000))
    rows = [
        ("1", "11", "Hats", f"{common_terms} brim"),
        ("2", "12", "Shoes", f"{common_terms} heel"),
    ]
    rows += [("3", "13", None, "brim"), ("4", "14", None, "heel")]
    raw_df = make_source_df(
        spark, ["article_id", "product_code", "product_group_name", "prod_name"], rows
    )
    predictions = sorted(
        collect_tuples(classify_product_group(build_dimension(raw_df, ARTICLES)))
    )
    assert [row[2] for row in predictions] == ["Hats", "Shoes"]


def test_demand_forecast_trains_on_earliest_weeks_of_single_department(spark):
    def run_forecast(initial_units):
        weekly_units = [*initial_units, *(2 + week // 6 for week in range(40))]
        sale_dates = (
            date(2024, 1, 1) + timedelta(weeks=week)
            for week, n in enumerate(weekly_units)
            for _ in range(n)
        )
        star = make_star(spark, [(str(day), "c", "1", "1") for day in sale_dates])
        return sorted(
            collect_tuples(forecast_department_demand(star), "forecast_units")
        )

    assert run_forecast([1, 1, 1, 1, 1, 1]) != run_forecast([1, 9, 9, 1, 1, 9])
