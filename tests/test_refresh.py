"""Tests for the end-to-end jobs and the CLI, from CSV sources to CSV reports."""

import logging
import re
import shutil

import pytest

from tests.helpers import make_sources, collect_tuples
from tillhouse.cli import main
from tillhouse.operators import audit
from tillhouse.operators.cleaning import CleaningRules
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.load import FullLoad, LoadOptions
from tillhouse.plans.refresh import Locations, refresh
from tillhouse.schemas import STAR_TABLES
from tillhouse.sources.warehouse import Transaction

TRANSACTION_HEADER = "t_dat,customer_id,article_id,price,sales_channel_rcd\n"
FILES = {
    "dimensions/articles.csv": "article_id,index_group_name,department_name\n"
    + "1,Women,Knit\n01,Men,\n",
    "dimensions/customers.csv": "customer_id,FN,age,club_member_status\nann,1.0,30,ENROLLED\n",
    "transactions/transactions_train.csv": TRANSACTION_HEADER
    + "2019-01-07,ann,1,0.03,1\nsoon,ann,1,0.03,1\n2019-01-08,ann,1,0.05,2\n2019-01-09,bo,1,1,1\n",
    "new/articles.csv": "article_id,index_group_name\n99,Coats\n",
    "new/customers.csv": "customer_id,age\nbo,60\n",
    "new/transactions.csv": TRANSACTION_HEADER
    + "2021-05-03,bo,99,0.0613,1\n2021-05-04,bo,99,0.0613,2\n",
}


@pytest.fixture
def site(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    return tmp_path


def read_exported_rows(base_dir, name):
    return (base_dir / "exports" / f"{name}.csv").read_text().splitlines()[1:]


def run(base_dir, command, *args):
    """Run a CLI command with the path options it accepts."""
    paths = {"warehouse": "warehouse"}
    if command in ("refresh", "add", "export"):
        paths["exports"] = "exports"
    if command in ("refresh", "add"):
        paths |= {"dimension-root": "dimensions", "transaction-root": "transactions"}
    return main([command, *(f"--{k}={base_dir / v}" for k, v in paths.items()), *args])


def build_new_file_args(base_dir, *names):
    return [f"--{name}={base_dir / 'new' / name}.csv" for name in names]


def test_refresh_reports_stage_counts_and_drops_stale_tables(
    spark, site, warehouse, caplog
):
    caplog.set_level(logging.INFO, "tillhouse")
    txn = warehouse.begin()
    txn.replace("left_over", spark.range(1))
    txn.commit()

    report = refresh(spark, Locations.under(str(site))).load

    assert report.counts == {
        "dim_articles": {"read": 2, "cleaned": 2, "loaded": 1},
        "dim_customers": {"read": 1, "cleaned": 1, "loaded": 1},
        "dim_date": {"loaded": 3},
        "fact_sales": {"read": 4, "cleaned": 3, "valid": 2, "loaded": 2},
    }
    assert "fact_sales: 4 read, 3 cleaned, 2 valid, 2 loaded" in caplog.text
    snapshot = warehouse.snapshot()
    assert {
        table: snapshot.read(table).schema for table in snapshot.tables
    } == STAR_TABLES
    assert read_exported_rows(site, "obj1_avg_price_per_category") == [
        "2019,Women,2,0.04,0.08"
    ]
    assert spark.table("v_sales_enriched").count() == 2


def test_sampling_is_applied_before_cleaning(spark, site):
    options = LoadOptions(sample=True, sample_rows=2)
    counts = refresh(spark, Locations.under(str(site)), options).load.counts
    assert counts["fact_sales"] == {"read": 2, "cleaned": 1, "valid": 1, "loaded": 1}


def test_no_transactions_yields_empty_facts_dates_and_reports(spark, site):
    (site / "transactions" / "transactions_train.csv").write_text(TRANSACTION_HEADER)
    totals = collect_tuples(refresh(spark, Locations.under(str(site))).control_totals())
    assert len(totals) == 11
    assert [row for row in totals if row[1:] != (0, None)] == [
        ("dim_articles", 1, None),
        ("dim_customers", 1, None),
    ]


def test_strict_refresh_is_atomic(spark, site, warehouse):
    locations = Locations.under(str(site))
    strict_options = LoadOptions(strict=True)
    refresh(spark, locations, strict_options)
    version = warehouse.snapshot().version
    report = read_exported_rows(site, "obj3_monthly_trend")
    with open(site / "transactions" / "transactions_train.csv", "a") as source:
        source.write("2019-02-01,ann,1,1,1\n2019-02-01,ann,1,1000000,1\n")

    with pytest.raises(
        ConstraintError, match="transactions.price breaks range in 1 rows"
    ):
        refresh(spark, locations, strict_options)

    assert warehouse.snapshot().version == version
    assert (
        read_exported_rows(site, "obj3_monthly_trend")
        == report
        == ["2019,1,January,2,1,0.08,0.04"]
    )


def test_rejected_load_can_reuse_load_id_after_source_is_fixed(spark, warehouse):
    options = LoadOptions(load_id="tonight", strict=True)
    invalid, fixed = (
        make_sources(spark, [("2024-01-01", "c", "1", p)]) for p in ("1e6", "1")
    )
    with pytest.raises(ConstraintError):
        FullLoad(warehouse, invalid, options).run()
    assert FullLoad(warehouse, fixed, options).run().counts["fact_sales"]["loaded"] == 1


def test_cli_ingests_valid_files_from_directory(spark, site):
    assert (
        main(
            ["ingest", "transactions", str(site / "new"), "--output", str(site / "out")]
        )
        == 0
    )
    ingested = collect_tuples(
        spark.read.parquet(str(site / "out")), "source_file", "record_no"
    )
    assert ingested == [("transactions.csv", 1), ("transactions.csv", 2)]


def test_cli_reports_missing_source(spark, tmp_path, caplog):
    assert run(tmp_path, "refresh") == 1
    assert "source is absent" in caplog.text


def test_load_resumes_idempotently_after_crash_before_commit(
    spark, warehouse, monkeypatch
):
    sources = make_sources(
        spark, [("2024-01-01", "c", "1", str(n // 2)) for n in range(9)]
    )
    options = LoadOptions(load_id="tonight", fact_slices=3)
    interrupted_load = FullLoad(warehouse, sources, options)
    interrupted_load.prepare()
    interrupted_load.write_fact_slice()
    first_slice_files = set(warehouse.draft("tonight").read("fact_sales").inputFiles())

    def simulate_crash(txn):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Transaction, "commit", simulate_crash)
        interrupted_load.run()
    assert "fact_sales" not in warehouse.snapshot()

    for _ in range(2):
        FullLoad(warehouse, sources, options).run()
    facts = warehouse.read("fact_sales")
    assert sorted(collect_tuples(facts, "sale_id", "price")) == [
        (n + 1, n // 2) for n in range(9)
    ]
    assert first_slice_files < set(facts.inputFiles())
    assert warehouse.snapshot().version == 1


def test_load_id_cannot_be_reused_with_different_options_or_sources(
    site, warehouse, caplog
):
    sample_args = ["--sample", "--sample-rows=1", "--load-id=x"]
    assert run(site, "refresh", *sample_args) == 0
    assert run(site, "refresh", "--load-id=x") == 1
    assert run(site, "refresh", *sample_args, "--channel-column=via") == 1
    assert (
        run(site, "add", *sample_args, *build_new_file_args(site, "transactions")) == 1
    )
    (site / "dimensions" / "customers.csv").write_text("customer_id\nbo\n")
    assert run(site, "refresh", *sample_args) == 1
    assert caplog.text.count("load x was begun with other") == 4
    assert warehouse.snapshot().version == 1
    assert not list(site.glob("*/*.v1"))


def test_retried_add_appends_to_sources_once(site, warehouse, monkeypatch):
    def simulate_crash(load):
        raise OSError("power cut")

    command = [
        "add",
        "--load-id=y",
        *build_new_file_args(site, "articles", "customers", "transactions"),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FullLoad, "prepare", simulate_crash)
        run(site, *command)
    assert run(site, *command) == 0
    assert [path.suffix for path in site.glob("transactions/*.v*")] == [".v1"]
    assert warehouse.read("fact_sales").count() == 5
    assert sorted(path.name for path in site.glob("warehouse/tables/*")) == sorted(
        STAR_TABLES
    )


def test_rejected_strict_add_leaves_sources_unchanged(site, warehouse):
    (site / "new" / "transactions.csv").write_text(
        TRANSACTION_HEADER + "2021-05-03,ann,1,1e6,1\n"
    )
    assert run(site, "add", "--strict", *build_new_file_args(site, "transactions")) == 1
    assert not list(site.glob("*/*.v1"))


def test_audits_detect_missing_and_orphaned_rows(spark, warehouse):
    sources = make_sources(
        spark, [(f"2024-01-0{n}", f"c{n}", "1", str(n)) for n in (1, 2, 3)]
    )
    FullLoad(warehouse, sources).run()
    tables = {table: warehouse.read(table) for table in STAR_TABLES}
    tables["fact_sales"] = tables["fact_sales"].where("sale_id > 1")
    tables["dim_date"] = tables["dim_date"].where("day(date_id) <> 3")

    counts = {
        row[:2]: row[2] for row in collect_tuples(audit.stage_counts(sources, tables))
    }
    assert (counts["fact_sales", "valid"], counts["fact_sales", "loaded"]) == (3, 2)
    report = audit.foreign_key_report(sources.transactions, tables)
    violations = collect_tuples(report.where("stage = 'fact' AND orphan_rows > 0"))
    assert violations == [("fact", "transaction_date", 2, 1, 1, 3.0)]
