"""Load and query a retail sales warehouse. Locations are paths or any URI that Spark supports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, products, reports, sketches, trends
from tillhouse.models import (
    clustering,
    demand,
    embeddings,
    recommender,
    repeat_purchase,
    sales_channel,
)
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    add_missing_fields,
)
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans import refresh
from tillhouse.plans.catalog import run_sql, stored_star
from tillhouse.plans.database import register_database
from tillhouse.plans.delivered_files import load_deliveries
from tillhouse.plans.incremental import load_batch
from tillhouse.plans.load import SAMPLE_ROWS, LoadIdError, LoadOptions
from tillhouse.plans.report_changes import compare_exports
from tillhouse.queries.directory import discover_queries
from tillhouse.schemas import SOURCES, Source, SourceRows
from tillhouse.session import build_session
from tillhouse.sources import deliveries
from tillhouse.sources.csv_source import SourceError, SourceRoots, read_csv
from tillhouse.sources.warehouse import ConflictError, Warehouse
from tillhouse.streaming import feed, profiles, sales

log = logging.getLogger(__name__)

ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        *(report.build for report in reports.REPORTS),
        reports.customer_summary,
        reports.reconcile_reports,
        products.product_hierarchy_rollup,
        products.channel_share_by_department,
        products.top_articles_per_month,
        products.article_abc_classes,
        products.article_lifecycle,
        products.markdown_sales,
        products.price_elasticity,
        products.price_outliers,
        trends.category_growth,
        trends.daily_trend,
        customers.segment_product_affinity,
        customers.cohort_retention,
        customers.monthly_customer_flow,
        customers.rfm_scores,
        customers.repurchase_intervals,
        baskets.basket_profile,
        baskets.articles_bought_together,
        baskets.frequent_article_sets,
        baskets.similar_articles,
        baskets.article_centrality,
        baskets.article_families,
        baskets.article_communities,
        sketches.price_quantiles,
        sketches.best_sellers,
        recommender.recommend_articles,
        repeat_purchase.predict_repeat_purchase,
        demand.forecast_department_demand,
        clustering.cluster_customers,
        sales_channel.infer_sales_channel,
        embeddings.article_embeddings,
    )
}

STREAMS = {
    "fact-load": sales.start_fact_load,
    "monthly-trend": sales.start_monthly_trend,
    "customer-loyalty": sales.start_customer_loyalty,
    "daily-chart": feed.start_daily_chart,
    "daily-revenue": feed.start_daily_revenue,
    "customer-inserts": profiles.start_customer_inserts,
    "profile-matching": profiles.start_profile_matching,
}

INGESTS = {
    "articles": deliveries.ingest_articles,
    "customers": deliveries.ingest_customers,
    "transactions": deliveries.ingest_transactions,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def _build_cleaning_rules(args: argparse.Namespace) -> CleaningRules:
    return CleaningRules(
        channel_column=args.channel_column.lower(), day_pattern=args.day_pattern
    )


def _build_job_config(
    args: argparse.Namespace,
) -> tuple[refresh.Locations, LoadOptions]:
    roots = SourceRoots(args.dimension_root, args.transaction_root)
    options = LoadOptions(
        sample=args.sample,
        sample_rows=args.sample_rows,
        strict=args.strict,
        load_id=args.load_id,
        fact_slices=args.fact_slices,
        rules=_build_cleaning_rules(args),
        database=args.database,
    )
    return refresh.Locations(roots, args.warehouse, args.exports), options


def _read_new_rows(spark: SparkSession, args: argparse.Namespace) -> SourceRows:
    def read_source(source: Source) -> DataFrame:
        if path := getattr(args, source.name):
            return read_csv(spark, path)
        return add_missing_fields(spark.range(0).toDF("line_no"), source.required)

    return SourceRows(*map(read_source, SOURCES))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _show_exports(exports: dict[str, DataFrame], args: argparse.Namespace) -> None:
    for name, report_df in exports.items():
        print(name)
        report_df.drop("row_no").show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the warehouse from the CSV sources and export the six reports."""
    _show_exports(refresh.refresh(spark, *_build_job_config(args)).exports, args)


def _add(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the rows of CSV files to the sources, then refresh."""
    _show_exports(
        refresh.add_and_refresh(
            _read_new_rows(spark, args), *_build_job_config(args)
        ).exports,
        args,
    )


def _load_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the rows of CSV files to the warehouse without rebuilding it."""
    warehouse = Warehouse(spark, args.warehouse)
    load_batch(
        warehouse,
        args.batch_id,
        _read_new_rows(spark, args),
        _build_cleaning_rules(args),
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the six reports from the current warehouse snapshot."""
    star = stored_star(Warehouse(spark, args.warehouse).snapshot())
    _show_exports(refresh.export_reports(star, args.exports), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on the warehouse tables and v_sales_enriched."""
    _write_or_show(run_sql(Warehouse(spark, args.warehouse), args.text), args)


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, analysis or model on the warehouse."""
    _write_or_show(
        ANALYSES[args.name](stored_star(Warehouse(spark, args.warehouse).snapshot())),
        args,
    )


def _read_delivered_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    source = next(source for source in SOURCES if source.name == args.source)
    return deliveries.read_deliveries(spark, args.folder, source)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a folder of small CSV files with varying schemas into one cleaned table."""
    transform = deliveries.check_headers if args.check else INGESTS[args.source]
    _write_or_show(
        transform(_read_delivered_files(spark, args), _build_cleaning_rules(args)), args
    )


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new CSV files from a folder into the warehouse and show the file ledger."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        load_deliveries(
            warehouse, _read_delivered_files(spark, args), _build_cleaning_rules(args)
        ),
        args,
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the current warehouse snapshot under persistent names in a catalog database."""
    register_database(Warehouse(spark, args.warehouse).snapshot(), args.database)


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show row-level differences between two folders of exported reports."""
    _write_or_show(compare_exports(spark, *args.folders), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of landed Parquet tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on files as they arrive in an input folder."""
    query = STREAMS[args.job](
        Warehouse(spark, args.warehouse), *args.inbox, rules=_build_cleaning_rules(args)
    )
    try:
        if args.once:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the given tables and list the data folders no longer in use."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in args.tables:
        transaction = warehouse.begin()
        transaction.compact(table)
        transaction.commit()
    print(*warehouse.unused_folders(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    warehouse, exports, rules, job, new_rows, display, output = (
        make_parent_parser() for _ in range(7)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root of the warehouse tables"
    )
    exports.add_argument(
        "--exports", required=True, help="folder for the six CSV reports"
    )
    rules.add_argument("--channel-column", default=DEFAULT_RULES.channel_column)
    rules.add_argument(
        "--day-pattern", help="Spark datetime pattern, if days are not yyyy-MM-dd"
    )
    job.add_argument(
        "--dimension-root", required=True, help="holds articles.csv, customers.csv"
    )
    job.add_argument(
        "--transaction-root", required=True, help="holds transactions_train.csv"
    )
    job.add_argument(
        "--sample", action="store_true", help="load only the first transactions"
    )
    job.add_argument("--sample-rows", type=int, default=SAMPLE_ROWS)
    job.add_argument(
        "--strict", action="store_true", help="stop if a constraint is broken"
    )
    job.add_argument(
        "--load-id", help="a name under which a stopped load can be resumed"
    )
    job.add_argument(
        "--fact-slices", type=int, default=1, help="steps in which facts are saved"
    )
    job.add_argument(
        "--database", help="catalog database in which to publish tables and view"
    )
    for source in SOURCES:
        new_rows.add_argument(
            f"--{source.name}", help=f"CSV file or folder of new {source.name}"
        )
    display.add_argument(
        "--rows", type=int, default=250, help="rows to print of each result"
    )
    output.add_argument(
        "--output", help="save the whole result as Parquet instead of printing"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, job, warehouse, exports, rules, display)
    add_command("add", _add, new_rows, job, warehouse, exports, rules, display)
    add_command("load-batch", _load_batch, new_rows, warehouse, rules).add_argument(
        "batch_id"
    )
    add_command("export", _export, warehouse, exports, display)
    add_command("sql", _sql, warehouse, display, output).add_argument("text")
    analyze = add_command("analyze", _analyze, warehouse, display, output)
    analyze.add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of %(choices)s"
    )
    add_command("register", _register, warehouse).add_argument("database")
    add_command("compare", _compare, display, output).add_argument(
        "folders", nargs=2, help="old, new"
    )
    input_files = make_parent_parser()
    input_files.add_argument("source", choices=INGESTS)
    input_files.add_argument("folder")
    add_command(
        "load-files", _load_files, input_files, warehouse, rules, display, output
    )
    ingest = add_command("ingest", _ingest, input_files, rules, display, output)
    ingest.add_argument(
        "--check", action="store_true", help="only report on the headers"
    )
    query = add_command("query", _query, display, output)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--data", required=True, help="folder of landed tables")
    stream = add_command("stream", _stream, warehouse, rules)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "inbox", nargs="+", help="for profile-matching: the feed's, the profiles'"
    )
    stream.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )
    add_command("compact", _compact, warehouse).add_argument("tables", nargs="*")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 if a source is invalid or a load is rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (SourceError, ConstraintError, LoadIdError, ConflictError) as error:
        log.error("%s", error)
        return 1
    return 0
