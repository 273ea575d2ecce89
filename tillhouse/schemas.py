"""Schemas for the three sources and the warehouse tables built from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()
DATE = DateType()
PRICE = DecimalType(10, 4)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DIM_ARTICLES = _struct(
    article_id=TEXT,
    product_code=TEXT,
    prod_name=TEXT,
    product_type_no=INT,
    product_type_name=TEXT,
    product_group_name=TEXT,
    graphical_appearance_no=INT,
    graphical_appearance_name=TEXT,
    colour_group_code=TEXT,
    colour_group_name=TEXT,
    perceived_colour_value_name=TEXT,
    perceived_colour_master_name=TEXT,
    department_no=INT,
    department_name=TEXT,
    index_code=TEXT,
    index_name=TEXT,
    index_group_no=INT,
    index_group_name=TEXT,
    section_no=INT,
    section_name=TEXT,
    garment_group_no=INT,
    garment_group_name=TEXT,
    detail_desc=TEXT,
)

DIM_CUSTOMERS = _struct(
    customer_id=TEXT,
    fn=DOUBLE,
    active=DOUBLE,
    club_member_status=TEXT,
    fashion_news_frequency=TEXT,
    age=DOUBLE,
    postal_code=TEXT,
    age_group=TEXT,
)

DIM_DATE = _struct(
    date_id=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=TEXT,
    week=INT,
    day_of_week=INT,
    day_name=TEXT,
    is_weekend=BooleanType(),
)

FACT_SALES = _struct(
    sale_id=LongType(),
    customer_id=TEXT,
    article_id=TEXT,
    transaction_date=DATE,
    price=PRICE,
    sales_channel=INT,
    source_file=TEXT,
)

STAR_TABLES = {
    "dim_articles": DIM_ARTICLES,
    "dim_customers": DIM_CUSTOMERS,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}
ENRICHED_VIEW = "v_sales_enriched"

# Columns of a cleaned transaction: all fact columns except sale_id.
PURCHASE_COLUMNS = tuple(FACT_SALES.names[1:])


@dataclass(frozen=True)
class Source:
    """Specification of an input file type. All fields are read as strings."""

    name: str
    file_name: str
    table: str
    fields: tuple[str, ...]
    required: tuple[str, ...]
    key: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def optional(self) -> tuple[str, ...]:
        return tuple(name for name in self.fields if name not in self.required)

    @property
    def schema(self) -> StructType:
        """The schema of this source's target warehouse table."""
        return STAR_TABLES[self.table]


ARTICLES = Source(
    name="articles",
    file_name="articles.csv",
    table="dim_articles",
    fields=tuple(DIM_ARTICLES.names),
    required=("article_id",),
    key="article_id",
    # Maximum length of each warehouse column, in characters.
    max_lengths={
        **{name: 100 for name in DIM_ARTICLES.names if name.endswith("_name")},
        "article_id": 20,
        "product_code": 20,
        "prod_name": 255,
        "colour_group_code": 10,
        "index_code": 10,
    },
)

CUSTOMERS = Source(
    name="customers",
    file_name="customers.csv",
    table="dim_customers",
    fields=tuple(name for name in DIM_CUSTOMERS.names if name != "age_group"),
    required=("customer_id",),
    key="customer_id",
    # Maximum length of each warehouse column, in characters.
    max_lengths={
        "customer_id": 80,
        "club_member_status": 255,
        "fashion_news_frequency": 255,
        "postal_code": 255,
    },
)

TRANSACTIONS = Source(
    name="transactions",
    file_name="transactions_train.csv",
    table="fact_sales",
    fields=("t_dat", "customer_id", "article_id", "price", "sales_channel_rcd"),
    required=("t_dat", "customer_id", "article_id", "price"),
)

DIMENSIONS = (ARTICLES, CUSTOMERS)
SOURCES = (ARTICLES, CUSTOMERS, TRANSACTIONS)


class SourceRows(NamedTuple):
    """One DataFrame per source: string columns plus ``line_no``, a unique bigint in file order."""

    articles: DataFrame
    customers: DataFrame
    transactions: DataFrame

    def of(self, source: Source) -> DataFrame:
        return getattr(self, source.name)
