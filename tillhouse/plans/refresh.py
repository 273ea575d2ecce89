"""End-to-end jobs that build the warehouse from CSV sources and export the six reports."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.analytics.reports import REPORTS, Report
from tillhouse.functions.money import TOTAL_DECIMAL_TYPE
from tillhouse.operators.constraints import ConstraintError, Violation, check_sources
from tillhouse.operators.extension import EXTENDED_ORDER, extend_source
from tillhouse.operators.star import Star
from tillhouse.plans.catalog import register_views, stored_star
from tillhouse.plans.database import register_database
from tillhouse.plans.load import (
    DEFAULT_OPTIONS,
    FullLoad,
    LoadIdError,
    LoadOptions,
    LoadReport,
)
from tillhouse.schemas import SOURCES, Source, SourceRows
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_source import (
    SourceRoots,
    list_version_tags,
    fingerprint,
    find_latest_version,
    read_sources,
    write_sources,
)
from tillhouse.sources.exports import PendingExport, write_export
from tillhouse.sources.files import FileSystemClient, join
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Locations:
    """Input and output locations for a refresh. Each may be a path or any URI Spark supports."""

    sources: SourceRoots
    warehouse: str
    exports: str

    @classmethod
    def under(cls, base_dir: str) -> Locations:
        """Return locations that are all subdirectories of ``base_dir``."""
        roots = SourceRoots(
            join(base_dir, "dimensions"), join(base_dir, "transactions")
        )
        return cls(roots, join(base_dir, "warehouse"), join(base_dir, "exports"))


@dataclass(frozen=True)
class RefreshResult:
    """The output of a refresh: its load report and every table, view and export, keyed by name."""

    load: LoadReport
    relations: dict[str, DataFrame]
    exports: dict[str, DataFrame]

    def control_totals(self) -> DataFrame:
        """Compute each output's row count and exact monetary total from the written data."""

        def compute_totals(name: str, df: DataFrame, amount: Column) -> DataFrame:
            return df.agg(
                lit(name).alias("output_name"),
                count("*").alias("row_count"),
                F.sum(amount).cast("double").alias("amount"),
            )

        totals = [
            compute_totals(
                name, df, col("price") if "price" in df.columns else lit(None)
            )
            for name, df in self.relations.items()
        ] + [
            compute_totals(
                r.export_name,
                self.exports[r.export_name],
                col(r.amount).cast(TOTAL_DECIMAL_TYPE),
            )
            for r in REPORTS
        ]
        return reduce(DataFrame.unionByName, totals)


def _write_reports(star: Star, output_dir: str) -> list[PendingExport]:
    # Short ids are enough: three reports aggregate by customer, and none outputs a customer id.
    star = star.with_short_customer_ids()

    def write_report(report: Report) -> PendingExport:
        return write_export(
            report.build(star), report.order(), output_dir, report.export_name
        )

    return run_concurrently(
        star.purchases.sparkSession, *(partial(write_report, r) for r in REPORTS)
    )


def _publish_reports(pending_exports: list[PendingExport]) -> dict[str, DataFrame]:
    return {
        report.export_name: export.publish()
        for report, export in zip(REPORTS, pending_exports)
    }


def export_reports(star: Star, output_dir: str) -> dict[str, DataFrame]:
    """Export the six reports as CSV to ``output_dir``, read them back and return them by name.

    Existing files are not replaced until all six reports are written.
    """
    return _publish_reports(_write_reports(star.settled(), output_dir))


def rebuild(
    sources: SourceRows,
    locations: Locations,
    options: LoadOptions = DEFAULT_OPTIONS,
    origin: str | None = None,
) -> RefreshResult:
    """Rebuild the warehouse from ``sources``, register its SQL views and export the reports."""
    spark = sources.transactions.sparkSession
    warehouse = Warehouse(spark, locations.warehouse)
    load = FullLoad(warehouse, sources, options, origin)
    star = stored_star(load.build())
    # Write the reports while the tables are validated, but publish them only after the tables.
    (report, relations), pending_exports = run_concurrently(
        spark,
        lambda: (load.publish(), register_views(warehouse.snapshot())),
        lambda: _write_reports(star, locations.exports),
    )
    if options.database:
        register_database(warehouse.snapshot(), options.database)
    return RefreshResult(report, relations, _publish_reports(pending_exports))


def refresh(
    spark: SparkSession, locations: Locations, options: LoadOptions = DEFAULT_OPTIONS
) -> RefreshResult:
    """Rebuild the warehouse and the reports from the three CSV sources.

    Raises ``SourceError`` for a missing or invalid source, ``LoadIdError`` for a load id reused
    with different sources or options and, in strict mode, ``ConstraintError`` for constraint
    violations. In each case, all tables and exports are left unchanged.
    """
    # Push the sample limit down to the reader so it can skip most of the source.
    limit = options.sample_rows if options.sample else None
    origin = None
    if options.load_id:
        fs = FileSystemClient(spark)
        versions = [
            find_latest_version(fs, locations.sources.of(s), s) for s in SOURCES
        ]
        origin = f"{limit} rows of {fingerprint(fs, versions)}"
    sources = read_sources(
        spark, locations.sources, options.rules.missing_tokens, limit
    )
    return rebuild(sources, locations, replace(options, sample=False), origin)


def _find_pending_sources(
    new_rows: SourceRows, locations: Locations, load_id: str
) -> tuple[list[Source], str]:
    """Return the sources this load has not yet extended, and the load's version tag."""
    spark = new_rows.transactions.sparkSession
    fs = FileSystemClient(spark)
    tag = (
        f"{load_id}\n{fingerprint(fs, [f for df in new_rows for f in df.inputFiles()])}"
    )
    tags_per_source = [
        list_version_tags(fs, locations.sources.of(source), source)
        for source in SOURCES
    ]
    pending = [
        source for source, tags in zip(SOURCES, tags_per_source) if tag not in tags
    ]
    has_tag_conflict = any(
        t != tag and t.startswith(f"{load_id}\n")
        for tags in tags_per_source
        for t in tags
    )
    has_checkpoint = (
        Warehouse(spark, locations.warehouse).draft(load_id).snapshot().version > 0
    )
    if has_tag_conflict or (pending and has_checkpoint):
        raise LoadIdError(f"load {load_id} was begun with other new rows")
    return pending, tag


def add_and_refresh(
    new_rows: SourceRows,
    locations: Locations,
    options: LoadOptions = DEFAULT_OPTIONS,
    existing_rows: SourceRows | None = None,
) -> RefreshResult:
    """Write new versions of the CSV sources that include ``new_rows``, then refresh from them.

    ``existing_rows`` defaults to the contents of the CSV sources. Retrying with the same load id
    never extends a source twice, and a run that fails strict validation leaves all sources
    unchanged.
    """
    spark = new_rows.transactions.sparkSession
    rules = options.rules
    pending, tag = SOURCES, None
    if options.load_id:
        pending, tag = _find_pending_sources(new_rows, locations, options.load_id)
    if pending:
        existing_rows = existing_rows or read_sources(
            spark, locations.sources, rules.missing_tokens
        )
        extended = SourceRows(
            *map(partial(extend_source, rules=rules), existing_rows, new_rows, SOURCES)
        )
        if options.strict:
            violations = map(
                Violation.of,
                check_sources(extended, rules).where("violations > 0").collect(),
            )
            if blocking := sorted(
                violation for violation in violations if violation.is_blocking
            ):
                raise ConstraintError(blocking)
        # Transactions are published last because appending them is the only non-idempotent step.
        write_sources(
            locations.sources,
            [(s, extended.of(s)) for s in pending],
            EXTENDED_ORDER,
            tag,
        )
    return refresh(spark, locations, options)
