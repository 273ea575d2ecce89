"""Test source cleaning, keep-first deduplication and constraint validation."""

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import make_df, make_sources, make_source_df, collect_tuples
from tillhouse.operators import cleaning, constraints
from tillhouse.operators.star import Star, build_dim_date, build_dimension
from tillhouse.schemas import ARTICLES, DIM_ARTICLES, DIM_CUSTOMERS, TRANSACTIONS


def test_null_labels_default_to_unknown_and_missing_columns_to_null(spark):
    raw_df = make_source_df(
        spark, [" Article_ID ", "PROD_NAME", "shelf.no"], [("12", None, "3")]
    )
    cleaned_df = cleaning.clean_articles(raw_df)
    assert cleaned_df.columns == ["line_no", *DIM_ARTICLES.names]
    assert collect_tuples(cleaned_df, "article_id", "prod_name", "department_name") == [
        ("0000000012", "Unknown", None)
    ]


def test_customers_require_only_an_id(spark):
    cleaned_df = cleaning.clean_customers(
        make_source_df(spark, ["customer_id"], [("c",)])
    )
    assert collect_tuples(cleaned_df) == [
        (1, "c", None, None, "Unknown", "Unknown", None, None, "Unknown")
    ]


def test_only_incomplete_transactions_are_dropped(spark):
    rows = [
        ("2018-02-30", "c", "1", "0.1", "1"),
        ("2018-02-01", None, "1", "0.1", "1"),
        ("2018-02-01", "c", "NA", "0.1", "1"),
        ("2018-02-01", "c", "1", "x", "1"),
        ("2018-02-01", "c", "1", "-0.1", None),
        ("2018-02-01", "c", "1", "-0.1", None),
    ]
    cleaned_df = cleaning.clean_transactions(
        make_source_df(spark, TRANSACTIONS.fields, rows)
    )
    expected_values = (
        "c",
        "0000000001",
        date(2018, 2, 1),
        Decimal("-0.1"),
        None,
        "transactions_train.csv",
    )
    assert collect_tuples(cleaned_df) == [(5, *expected_values), (6, *expected_values)]


def test_channel_column_is_configurable_and_logged_when_missing(spark, caplog):
    raw_df = make_source_df(
        spark, [*TRANSACTIONS.required, "via"], [("2018-02-01", "c", "1", "1", "2")]
    )
    assert collect_tuples(cleaning.clean_transactions(raw_df), "sales_channel") == [
        (None,)
    ]
    assert "no column sales_channel_rcd" in caplog.text
    rules = cleaning.CleaningRules(channel_column="via")
    assert collect_tuples(
        cleaning.clean_transactions(raw_df, rules), "sales_channel"
    ) == [(2,)]


def test_nan_is_stored_as_null(spark):
    df = make_df(
        spark, "customer_id age extra", [("a", float("nan"), 1), ("b", 30.0, 1)]
    )
    conformed_df = cleaning.conform_to_schema(df, DIM_CUSTOMERS)
    assert conformed_df.columns == DIM_CUSTOMERS.names
    assert collect_tuples(conformed_df, "age", "postal_code") == [
        (None, None),
        (30.0, None),
    ]


def test_deduplication_keeps_first_row_per_padded_id_including_null_fields(spark):
    rows = [
        (9, "0123", "later", "5"),
        (-4, "123", "first", None),
        (1, None, "no id", "6"),
    ]
    raw_df = make_source_df(
        spark, ["line_no", "article_id", "prod_name", "section_no"], rows
    )
    dimension_df = build_dimension(raw_df, ARTICLES)
    assert collect_tuples(dimension_df, "article_id", "prod_name", "section_no") == [
        ("0000000123", "first", None)
    ]


def test_each_violation_type_is_counted(spark):
    rows = [
        ("1", "x" * 255, "2147483647.4"),
        ("01", "x" * 256, "3e9"),
        ("NA", None, "tbd"),
    ]
    raw_df = make_source_df(spark, ["article_id", "prod_name", "section_no"], rows)
    violations_df = constraints.check_source(raw_df, ARTICLES).where("violations > 0")
    assert sorted(
        collect_tuples(violations_df, "column_name", "rule", "violations")
    ) == [
        ("article_id", "not_null", 1),
        ("article_id", "unique", 1),
        ("prod_name", "length", 1),
        ("section_no", "range", 1),
    ]


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_duplicate_or_null_primary_key_raises(spark, keys):
    with pytest.raises(
        constraints.ConstraintError, match="t.id breaks primary_key in 1 rows"
    ):
        constraints.require_primary_key(make_df(spark, "id", zip(keys)), "t", "id")


def test_foreign_key_violation_raises(spark):
    rows = [("2024-01-01", "a", "1", "1"), ("2024-01-02", "b", "1", "1")]
    star = Star.from_sources(make_sources(spark, rows))
    dimensions = {
        "dim_articles": star.articles,
        "dim_customers": star.customers.where("customer_id = 'a'"),
        "dim_date": build_dim_date(star.purchases.limit(0)),
    }
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.require_foreign_keys(star.purchases, dimensions)
    violation_counts = {
        violation.column_name: violation.rows for violation in exc_info.value.violations
    }
    assert violation_counts == {"customer_id": 1, "transaction_date": 2}
