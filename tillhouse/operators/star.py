"""The star schema as DataFrames: building fact and dimension tables, and querying sales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from tillhouse.functions.calendar import calendar_columns
from tillhouse.functions.labels import CHANNEL_NAMES, channel_name
from tillhouse.functions.money import units_and_revenue
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_dimension,
    clean_transactions,
    clean_transaction_ids,
)
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import (
    HotKeys,
    UnmatchedKeys,
    fits_broadcast,
    lookup,
    salted_join,
)
from tillhouse.operators.ordering import number_rows, number_stored_rows
from tillhouse.schemas import (
    ARTICLES,
    CUSTOMERS,
    DIMENSIONS,
    FACT_SALES,
    Source,
    SourceRows,
)
from tillhouse.sources.scratch import materialize

# Dimension attributes exposed by the enriched sales view, in the view's column order.
VIEW_CALENDAR_COLUMNS = ("year", "quarter", "month", "month_name", "week", "is_weekend")
VIEW_ARTICLE_COLUMNS = (
    "prod_name",
    "product_type_name",
    "product_group_name",
    "department_name",
    "index_name",
    "index_group_name",
    "garment_group_name",
    "colour_group_name",
    "section_name",
)
VIEW_CUSTOMER_COLUMNS = (
    "age",
    "age_group",
    "club_member_status",
    "fashion_news_frequency",
)


def build_dimension(
    raw: DataFrame, source: Source, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean and deduplicate a dimension, keeping the first row in file order per non-null id."""
    cleaned = clean_dimension(raw, source, rules).where(col(source.key).isNotNull())
    return first_per_key(cleaned, [source.key]).drop("line_no")


def distinct_days(purchases: DataFrame) -> DataFrame:
    return purchases.select(col("transaction_date").alias("date_id")).distinct()


def build_dim_date(purchases: DataFrame) -> DataFrame:
    """Build the date dimension with one row per purchase date. Gaps are not filled."""
    return distinct_days(purchases).withColumns(calendar_columns("date_id"))


def build_facts(
    sales: DataFrame, first_id: int = 1, are_stored: bool = False
) -> DataFrame:
    """Assign consecutive sale ids in file order and select the fact table's columns."""
    add_row_numbers = number_stored_rows if are_stored else number_rows
    return add_row_numbers(sales, "sale_id", first_id).select(FACT_SALES.names)


def hot_ids(rows: DataFrame) -> HotKeys:
    """Return the hot article and customer keys in ``rows``, whose ids must already be cleaned."""
    return HotKeys(rows, *([source.key] for source in DIMENSIONS))


def _short_id(key: str) -> Column:
    return xxhash64(key)


@dataclass(frozen=True)
class Star:
    """A star schema of purchases and their article and customer dimensions.

    A sale is a purchase that matches both dimensions. If ``verified`` is set, as for stored facts,
    referential integrity is assumed and a dimension is joined only for its attributes.
    Joins salt the ``hot`` keys. Without them, skew is left to adaptive query execution, which is
    sufficient if the dimensions are stored tables. ``unknown`` holds the purchases' unmatched keys,
    which allow orphans to be filtered out without a shuffle, even if the dimensions are large.
    """

    purchases: DataFrame
    articles: DataFrame
    customers: DataFrame
    verified: bool = False
    hot: HotKeys | None = None
    channel_names: Mapping[int, str] = field(default_factory=lambda: CHANNEL_NAMES)
    unknown: UnmatchedKeys | None = None

    @classmethod
    def from_sources(
        cls, sources: SourceRows, rules: CleaningRules = DEFAULT_RULES
    ) -> Star:
        """Build a star that cleans the sources on read, for queries that need no stored tables."""
        ids = clean_transaction_ids(sources.transactions, rules)
        dimensions = {
            s.key: build_dimension(sources.of(s), s, rules) for s in DIMENSIONS
        }
        return cls(
            purchases=clean_transactions(sources.transactions, rules),
            articles=dimensions[ARTICLES.key],
            customers=dimensions[CUSTOMERS.key],
            hot=hot_ids(ids),
            channel_names=rules.channel_names,
            unknown=UnmatchedKeys(ids, dimensions),
        )

    def has_large_dimension(self) -> bool:
        """Check whether any dimension is too large to broadcast with all its attributes."""
        return not all(fits_broadcast(self._dimension(source)) for source in DIMENSIONS)

    def channel_name(self) -> Column:
        return channel_name(names=self.channel_names)

    def where(self, condition: Column) -> Star:
        """Return a star with the purchases filtered by ``condition``."""
        return replace(self, purchases=self.purchases.where(condition))

    def sales(self, *attributes: str) -> DataFrame:
        """Return one row per sale, with the requested article and customer ``attributes``."""
        unknown_columns = set(attributes).difference(
            ARTICLES.schema.names, CUSTOMERS.schema.names
        )
        if unknown_columns:
            raise ValueError(f"no dimension has the columns {sorted(unknown_columns)}")
        with_articles = self._join(self.purchases, ARTICLES, attributes)
        return self._join(with_articles, CUSTOMERS, attributes)

    def numbered_buyers(self) -> tuple[DataFrame, DataFrame]:
        """Return the sales with a surrogate ``customer_no``, and its mapping to ``customer_id``.

        Jobs that shuffle the sales repeatedly use the surrogate key in place of the long id. Its
        values are arbitrary and not stable across calls.
        """
        surrogate_key = monotonically_increasing_id().alias("customer_no")
        key_mapping = materialize(self.customers.select(CUSTOMERS.key, surrogate_key))
        with_known_articles = self._join(self.purchases, ARTICLES, ())
        return (
            self._look_up(with_known_articles, key_mapping, CUSTOMERS.key, "inner"),
            key_mapping,
        )

    def with_short_customer_ids(self) -> Star:
        """Return a star with ``customer_id`` hashed to 64 bits, or ``self`` on a hash collision.

        Use this for jobs that distinguish customers but never output their ids, which dominate the
        shuffle size. Orphans are dropped first, using the original ids, so results stay exact.
        """
        key = CUSTOMERS.key
        customers = self.customers.withColumn(key, _short_id(key))
        if not customers.groupBy(key).count().where("count > 1").isEmpty():
            return self
        sales = self.sales().withColumn(key, _short_id(key))
        hot_keys = hot_ids(sales)
        return replace(
            self, purchases=sales, customers=customers, verified=True, hot=hot_keys
        )

    def article_totals(
        self, *attributes: str, by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Sum ``units`` and exact ``revenue`` per article and ``by``, adding ``attributes``."""
        return self._totals(ARTICLES, CUSTOMERS, attributes, by)

    def customer_totals(
        self, *attributes: str, by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Sum ``units`` and exact ``revenue`` per customer and ``by``, adding ``attributes``."""
        return self._totals(CUSTOMERS, ARTICLES, attributes, by)

    def settled(self) -> Star:
        """Return a star with its sales materialized for reuse, or ``self`` if already verified."""
        if self.verified:
            return self
        sales = materialize(self.sales())
        return replace(self, purchases=sales, verified=True, hot=hot_ids(sales))

    def with_sale_ids(self) -> Star:
        """Return a star whose sales have a ``sale_id``, assigned as in the fact table."""
        if "sale_id" in self.purchases.columns:
            return self
        # Numbering reads the sales twice, which is cheaper than materializing unless joins shuffle.
        is_large = self.has_large_dimension()
        sales = (self.settled() if is_large else self).sales()
        return replace(
            self, purchases=build_facts(sales, are_stored=is_large), verified=True
        )

    def enriched(self) -> DataFrame:
        """Return every sale with its calendar, article and customer attributes.

        Calendar attributes are derived from the date instead of joined. Any that already exist as
        partition columns are reused, so that filters on them get partition pruning.
        """
        calendar = calendar_columns("transaction_date")
        calendar |= {
            name: col(name) for name in calendar if name in self.purchases.columns
        }
        star = self.with_sale_ids()
        # Join the many article labels last to keep them out of any shuffle of the sales.
        with_customers = star._join(star.purchases, CUSTOMERS, VIEW_CUSTOMER_COLUMNS)
        return star._with_article_labels(with_customers).select(
            "sale_id",
            "transaction_date",
            *(calendar[name].alias(name) for name in VIEW_CALENDAR_COLUMNS),
            "article_id",
            *VIEW_ARTICLE_COLUMNS,
            "customer_id",
            *VIEW_CUSTOMER_COLUMNS,
            "price",
            "sales_channel",
            self.channel_name(),
        )

    def _with_article_labels(self, sales: DataFrame) -> DataFrame:
        """Join the view's article labels, shuffling the sales only if a query reads the labels.

        Every sale has a matching article, so a left join is equivalent to an inner join.
        """
        labels = self.articles.select(ARTICLES.key, *VIEW_ARTICLE_COLUMNS)
        if self.hot is None or fits_broadcast(labels):
            return self._look_up(sales, labels, ARTICLES.key, "inner")
        join_key = [ARTICLES.key]
        return salted_join(
            sales, labels, join_key, "left", ["sale_id"], self.hot, is_unique=True
        )

    def _dimension(self, source: Source) -> DataFrame:
        return self.articles if source is ARTICLES else self.customers

    def _join(
        self, rows: DataFrame, source: Source, attributes: Sequence[str]
    ) -> DataFrame:
        requested_columns = [name for name in attributes if name in source.schema.names]
        if self.verified and not requested_columns:
            return rows
        dimension = self._dimension(source)
        table = dimension.select(source.key, *requested_columns)
        if requested_columns:
            return self._look_up(rows, table, source.key, "inner")
        if (
            self.unknown
            and (unmatched := self.unknown.of(source.key, dimension)) is not None
        ):
            return rows.where(col(source.key).isNotNull()).join(
                unmatched, source.key, "left_anti"
            )
        return self._look_up(rows, table, source.key, "left_semi")

    def _look_up(
        self, rows: DataFrame, table: DataFrame, key: str, how: str
    ) -> DataFrame:
        if self.hot is None:
            return rows.join(table, key, how)
        row_id = "sale_id" if "sale_id" in rows.columns else "line_no"
        return lookup(rows, table, [key], how, spread_by=[row_id], hot=self.hot)

    def _totals(
        self,
        source: Source,
        other: Source,
        attributes: Sequence[str],
        by: Sequence[Column | str],
    ) -> DataFrame:
        """Aggregate before joining ``source``, so the join shuffles only totals and has no skew."""
        rows = self._join(self.purchases, other, ())
        totals = rows.groupBy(source.key, *by).agg(*units_and_revenue())
        if self.verified and not attributes:
            return totals
        # Use an inner join, since Spark would push a semi join down below the aggregate.
        return totals.join(
            self._dimension(source).select(source.key, *attributes), source.key
        )
