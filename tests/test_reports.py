"""Tests for the six reports: business rules on small datasets, and physical plans."""

import re

import pytest

from tests.helpers import (
    get_physical_plan,
    make_sources,
    make_star,
    make_source_df,
    collect_tuples,
)
from tillhouse.analytics import reports
from tillhouse.operators.star import Star
from tillhouse.plans.refresh import export_reports
from tillhouse.queries.workspace import build_landed_star

DAY = "2024-03-04"


def test_top_articles_breaks_ties_by_lowest_id(spark):
    star = make_star(
        spark, [(DAY, "c", str(article), "1") for article in range(21, 0, -1)]
    )
    assert collect_tuples(reports.top_articles(star), "article_id") == [
        (f"{n:010}",) for n in range(1, 21)
    ]


def test_loyal_buyers_also_count_as_repeat_buyers(spark):
    star = make_star(
        spark, [(DAY, f"c{n}", "1", "1") for n in (1, 2, 5, 6) for _ in range(n)]
    )
    assert collect_tuples(reports.customer_loyalty(star)) == [
        ("Unknown", "Unknown", 4, 3.5, 3.5, 3, 1)
    ]


def test_lifetime_values_are_rounded_before_averaging(spark):
    prices = {"a": "0.005", "b": "0.005", "c": "0"}
    star = make_star(
        spark, [(DAY, customer, "1", price) for customer, price in prices.items()]
    )
    assert collect_tuples(reports.customer_loyalty(star), "avg_lifetime_value") == [
        (0.01,)
    ]


def test_departments_group_by_exact_name_and_sort_in_dictionary_order(spark):
    names = [
        "Accents",
        "AZ Basics",
        "Été",
        "Knit fine",
        "Knit Fine",
        "Knit Fine ",
        "Knitwear",
    ]
    sources = make_sources(spark, [(DAY, "c", str(n), "1") for n in range(len(names))])
    article_rows = [(str(n), name) for n, name in enumerate(reversed(names))]
    articles = make_source_df(spark, ["article_id", "department_name"], article_rows)
    report = reports.channel_by_department(
        Star.from_sources(sources._replace(articles=articles))
    )
    assert collect_tuples(report, "department_name") == list(zip(names))


def test_exports_avoid_scientific_notation_and_overwrite_existing_files(
    spark, tmp_path
):
    rows = [
        ("2024-01-01", "c", "1", "0.0005"),
        *[("2024-02-01", "c", "1", "900000")] * 20,
    ]
    export_reports(make_star(spark, rows), str(tmp_path))
    header = "year,month,month_name,num_transactions,unique_customers,total_revenue,avg_price\n"
    assert (tmp_path / "obj3_monthly_trend.csv").read_text() == (
        f"{header}2024,1,January,1,1,0.0,0.0005\n2024,2,February,20,1,18000000.0,900000.0\n"
    )
    export_reports(make_star(spark, []), str(tmp_path))
    assert (tmp_path / "obj3_monthly_trend.csv").read_text() == header
    assert len(list(tmp_path.glob("*.csv"))) == 6


def test_unknown_attribute_raises_value_error(spark):
    with pytest.raises(ValueError, match="shoe_size"):
        make_star(spark, []).sales("shoe_size")


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.name)
def test_report_parses_transactions_once_and_prunes_columns(
    spark, shop, settings, report
):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_physical_plan(report.build(build_landed_star(spark, shop)))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(schemas) == 3 and all(schema.count(":") <= 5 for schema in schemas)
    assert plan.count("RLIKE(t_dat") == 1
    assert not re.search("Python|Cartesian|NestedLoop|Window", plan)


def test_large_dimensions_are_never_broadcast(spark, shop, no_broadcasts):
    assert "Broadcast" not in get_physical_plan(
        build_landed_star(spark, shop).enriched()
    )
