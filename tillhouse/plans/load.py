"""Full load: build the four star schema tables from source rows.

The tables are built in a draft and published atomically once all checks pass. Each completed
step is checkpointed in the draft, so a load restarted with the same ``load_id`` resumes where
it stopped, provided its sources and options are unchanged.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.parsing import parse_double
from tillhouse.operators.audit import transaction_counts
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    conform_to_schema,
    is_complete,
)
from tillhouse.operators.constraints import (
    ConstraintError,
    Violation,
    check_source,
    require_foreign_keys,
)
from tillhouse.operators.ordering import first_rows
from tillhouse.operators.star import (
    Star,
    build_dim_date,
    build_dimension,
    build_facts,
    hot_ids,
)
from tillhouse.operators.triage import select_accepted, validate_transactions
from tillhouse.schemas import (
    DIM_DATE,
    DIMENSIONS,
    FACT_SALES,
    PURCHASE_COLUMNS,
    STAR_TABLES,
    TRANSACTIONS,
    Source,
    SourceRows,
)
from tillhouse.session import run_concurrently, with_settings
from tillhouse.sources.files import FileSystemClient, generate_unique_name
from tillhouse.sources.scratch import generate_scratch_path
from tillhouse.sources.warehouse import (
    CONCURRENT_WRITER_CONF,
    Snapshot,
    Warehouse,
    can_write_without_repartition,
)

log = logging.getLogger(__name__)

# The number of leading transactions in a sample run.
SAMPLE_ROWS = 50_000


class LoadIdError(ValueError):
    """A load id was reused with different sources or options. Nothing was changed."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for a full load.

    ``sample`` loads only the first ``sample_rows`` transactions, counted before cleaning.
    ``strict`` fails the load on blocking constraint violations; otherwise they are only logged.
    ``load_id`` identifies the load so it can be resumed; use a new one when the sources change.
    ``fact_slices`` is the number of slices in which the facts are written and checkpointed.
    ``database`` is the catalog database in which a refresh registers the tables and the view.
    """

    sample: bool = False
    sample_rows: int = SAMPLE_ROWS
    strict: bool = False
    load_id: str | None = None
    fact_slices: int = 1
    rules: CleaningRules = DEFAULT_RULES
    database: str | None = None

    def __post_init__(self) -> None:
        if self.sample_rows < 1 or self.fact_slices < 1:
            raise ValueError("sample_rows and fact_slices must be at least 1")


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadReport:
    """A load's row counts by table and stage, and the constraint violations in its sources."""

    counts: dict[str, dict[str, int]]
    violations: list[Violation]

    @classmethod
    def of(cls, draft: Snapshot) -> LoadReport:
        return cls(
            draft.notes["counts"], [Violation(*v) for v in draft.notes["violations"]]
        )


class FullLoad:
    """A resumable full load. ``run`` executes the remaining steps; each can also be run alone.

    ``origin`` is a fingerprint of the sources and defaults to their file names.
    Raises ``LoadIdError`` if the load id was used with a different origin, sample or rules.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: SourceRows,
        options: LoadOptions = DEFAULT_OPTIONS,
        origin: str | None = None,
    ):
        self._warehouse = warehouse
        self._sources = sources
        self._options = options
        self._load_id = options.load_id or generate_unique_name("load")
        self._draft = warehouse.draft(self._load_id).begin()
        self._checks: dict[str, list[Row]] = {}
        if options.load_id:
            self._claim_load_id(origin or [sorted(df.inputFiles()) for df in sources])

    def _claim_load_id(self, origin: object) -> None:
        options = self._options
        job_signature = repr(
            (origin, options.sample and options.sample_rows, options.rules)
        )
        digest = hashlib.sha256(job_signature.encode()).hexdigest()
        if self._draft.notes.setdefault("job", digest) != digest:
            raise LoadIdError(
                f"load {self._load_id} was begun with other sources or options"
            )

    def run(self) -> LoadReport:
        self.build()
        return self.publish()

    def build(self) -> Snapshot:
        """Build and return the four tables, or return the current snapshot if already published."""
        current = self._warehouse.snapshot()
        if self._load_id in current.notes.get("loads", []):
            return current
        self.prepare()
        while self.slices_left:
            self.write_fact_slice()
        return self._draft

    def prepare(self) -> None:
        """Build the dimensions, validate and stage the transactions, and check constraints.

        A load that fails strict validation commits nothing, so a retry reads the corrected sources.
        Transactions are staged in the scratch directory; if they have expired, the load restarts.
        """
        staging_path = self._draft.notes.get("staged")
        is_staged = staging_path and FileSystemClient(self._warehouse.spark).exists(
            staging_path
        )
        if not is_staged:
            self._stage()
        self._report(LoadReport.of(self._draft).violations)
        if not is_staged:
            self._draft.commit()

    @property
    def slices_left(self) -> int:
        return len(self._draft.notes["slices"])

    def write_fact_slice(self) -> None:
        """Assign sale ids to the next line range, write its facts and checkpoint progress."""
        slices = self._draft.notes["slices"]
        counts = self._draft.notes["counts"]["fact_sales"]
        spark = with_settings(self._warehouse.spark, CONCURRENT_WRITER_CONF)
        sales = select_accepted(self._staged(spark)).where(
            col("line_no").between(*slices[0])
        )
        facts = conform_to_schema(
            build_facts(sales, counts["loaded"] + 1, are_stored=True), FACT_SALES
        )
        skip_repartition = can_write_without_repartition("fact_sales", facts)
        appended = self._draft.append(
            "fact_sales", facts, tidy=False, in_place=skip_repartition
        )
        counts["loaded"] += appended.count()
        slices.pop(0)
        self._draft.commit()

    def publish(self) -> LoadReport:
        """Validate foreign keys and replace the warehouse with the draft tables, at most once."""
        report = LoadReport.of(self._draft)
        published_loads = self._warehouse.snapshot().notes.get("loads", [])
        if self._load_id in published_loads:
            log.info("load %s is already published", self._load_id)
            return report
        fact_counts = report.counts["fact_sales"]
        if self.slices_left or fact_counts["loaded"] != fact_counts["valid"]:
            raise RuntimeError(f"load {self._load_id} has not written all its facts")
        tables = {table: self._draft.read(table) for table in STAR_TABLES}
        require_foreign_keys(tables["fact_sales"], tables)

        change = self._warehouse.begin()
        change.start_over(self._draft, STAR_TABLES)
        change.notes.update(
            loads=[*published_loads, self._load_id],
            last_sale_id=fact_counts["loaded"],
            channel_names=self._draft.notes["channel_names"],
            hot_ids=self._draft.notes["hot_ids"],
        )
        change.commit()
        for table, stage_counts in report.counts.items():
            log.info(
                "%s: %s",
                table,
                ", ".join(f"{n} {stage}" for stage, n in stage_counts.items()),
            )
        return report

    def _report(self, violations: list[Violation]) -> None:
        """Log violations and, in strict mode, raise ``ConstraintError`` if any are blocking."""
        for violation in violations:
            log.warning("%s", violation)
        blocking = [violation for violation in violations if violation.is_blocking]
        if self._options.strict and blocking:
            raise ConstraintError(blocking)

    def _raw(self, source: Source) -> DataFrame:
        raw = self._sources.of(source)
        if source is TRANSACTIONS and self._options.sample:
            return first_rows(raw, self._options.sample_rows)
        return raw

    def _check(self, source: Source) -> list[Row]:
        if source.name not in self._checks:
            check_results = check_source(self._raw(source), source, self._options.rules)
            self._checks[source.name] = check_results.collect()
        return self._checks[source.name]

    def _refuse_broken_dimensions(self) -> None:
        """Fail fast on a blocking dimension violation, reporting violations from all sources."""

        def find_violations(source: Source) -> list[Violation]:
            return [
                Violation.of(check) for check in self._check(source) if check.violations
            ]

        check_tasks = (partial(find_violations, source) for source in DIMENSIONS)
        violations = list(chain(*run_concurrently(self._warehouse.spark, *check_tasks)))
        if any(violation.is_blocking for violation in violations):
            self._report(sorted(violations + find_violations(TRANSACTIONS)))

    def _stage(self) -> None:
        """Write everything except the facts, and record the counts, violations and slices."""
        spark = self._warehouse.spark
        options = self._options
        self._checks.clear()
        if options.strict:
            self._refuse_broken_dimensions()
        dimension_results = run_concurrently(
            spark, *(partial(self._stage_dimension, s) for s in DIMENSIONS)
        )
        self._draft.tables.pop("fact_sales", None)
        metrics = self._stage_transactions()
        validated = self._staged(spark)
        dates = conform_to_schema(build_dim_date(validated), DIM_DATE)
        date_count, hot_key_hashes = run_concurrently(
            spark,
            lambda: self._draft.replace("dim_date", dates).count(),
            lambda: self._hot_ids(validated),
        )

        violations = [
            Violation(TRANSACTIONS.name, "price", "range", metrics.unread_price),
            Violation(
                TRANSACTIONS.name,
                options.rules.channel_column,
                "range",
                metrics.unread_channel,
            ),
        ]
        counts = {}
        for source, (source_checks, loaded_count) in zip(DIMENSIONS, dimension_results):
            read_count = source_checks[0].checked_rows
            counts[source.table] = dict(
                read=read_count, cleaned=read_count, loaded=loaded_count
            )
            violations += map(Violation.of, source_checks)
        counts["dim_date"] = dict(loaded=date_count)
        counts["fact_sales"] = dict(
            read=metrics.read, cleaned=metrics.cleaned, valid=metrics.valid, loaded=0
        )
        self._draft.notes.update(
            channel_names=list(options.rules.channel_names.items()),
            hot_ids=hot_key_hashes,
            counts=counts,
            violations=sorted(violation for violation in violations if violation.rows),
            slices=_split_line_range(
                metrics.first_line, metrics.last_line, options.fact_slices
            ),
        )

    def _stage_dimension(self, source: Source) -> tuple[list[Row], int]:
        """Write a dimension; return its source check results and the number of rows written."""
        raw = self._sources.of(source)
        rules = self._options.rules
        dimension = conform_to_schema(
            build_dimension(raw, source, rules), source.schema
        )
        checks, loaded_count = run_concurrently(
            self._warehouse.spark,
            lambda: self._check(source),
            lambda: self._draft.replace(source.table, dimension).count(),
        )
        return checks, loaded_count

    def _stage_transactions(self) -> Row:
        """Stage the cleaned transactions, collecting metrics on all input rows in the same pass."""
        dimensions = [self._draft.read(source.table) for source in DIMENSIONS]
        validated = validate_transactions(
            self._raw(TRANSACTIONS), *dimensions, self._options.rules
        )
        unparsed_cols = {
            "unread_price": col("unread")["price"],
            "unread_channel": col("unread")[self._options.rules.channel_column],
        }
        out_of_range = (count(parse_double(name)).alias(name) for name in unparsed_cols)
        observation = Observation()
        staging_path = generate_scratch_path(self._warehouse.spark, "staged")
        observed = validated.withColumns(unparsed_cols).observe(
            observation, *transaction_counts(), *out_of_range
        )
        cleaned = observed.where(is_complete()).select(
            "line_no", *PURCHASE_COLUMNS, "reason"
        )
        cleaned.write.parquet(staging_path, compression="zstd")
        self._draft.notes.update(
            staged=staging_path, staged_schema=cleaned.schema.toNullable().toDDL()
        )
        return Row(**observation.get)

    def _staged(self, spark: SparkSession) -> DataFrame:
        metadata = self._draft.notes
        return spark.read.schema(metadata["staged_schema"]).parquet(metadata["staged"])

    def _hot_ids(self, validated: DataFrame) -> list[int]:
        """Return hashes of the skewed join keys to salt; empty if dimensions can be broadcast."""
        star = Star(
            validated, *(self._draft.read(source.table) for source in DIMENSIONS)
        )
        return hot_ids(validated).hashes if star.has_large_dimension() else []


def _split_line_range(
    first: int | None, last: int | None, num_slices: int
) -> list[list[int]]:
    """Split lines into at most ``num_slices`` inclusive ranges, or one empty range if no lines."""
    if first is None or last is None:
        return [[1, 0]]
    slice_size = (last - first) // num_slices + 1
    return [
        [start, min(start + slice_size - 1, last)]
        for start in range(first, last + 1, slice_size)
    ]


def reload_facts(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite only the fact table with the sales in ``star`` and return the stored table."""
    change = warehouse.begin()
    facts = change.replace(
        "fact_sales", conform_to_schema(star.with_sale_ids().purchases, FACT_SALES)
    )
    # Valid rows get sequential ids before the write, so the highest id is the valid row count.
    valid_count, loaded_count = facts.agg(
        coalesce(F.max("sale_id"), lit(0)), count("*")
    ).first()
    change.notes.update(last_sale_id=valid_count, batches={})
    change.commit()
    log.info("fact_sales: %d valid, %d loaded", valid_count, loaded_count)
    return facts
