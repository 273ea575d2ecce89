"""Product analytics.

Window functions run over totals per article and period, so partition size is bounded by the date
range regardless of sales volume. Catalogue-wide rankings use ``running_totals``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    log,
    max_by,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    var_pop,
    when,
)

from tillhouse.analytics.reports import TOP_ARTICLES
from tillhouse.functions.calendar import month_start, week_start
from tillhouse.functions.labels import IN_STORE, ONLINE, UNKNOWN
from tillhouse.functions.money import (
    TOTAL_DECIMAL_TYPE,
    zero_if_null,
    safe_divide,
    summed_units_and_revenue,
    units_and_revenue,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize

HIERARCHY = ("index_group_name", "department_name", "product_type_name")


def product_hierarchy_rollup(star: Star) -> DataFrame:
    """Roll up units, revenue and exact distinct customer and article counts by hierarchy level.

    Sales are pre-aggregated to one row per leaf and customer, plus one per article. These rows are
    repartitioned by customer or article before being exploded to the four levels, so the copies
    are never shuffled. Counting the rows remaining at each level gives the distinct counts.
    """
    id_columns = ["customer_id", "article_id"]
    leaf_totals = (
        star.sales(*HIERARCHY)
        .groupingSets(
            [[*HIERARCHY, column] for column in id_columns], *HIERARCHY, *id_columns
        )
        .agg(*units_and_revenue())
    )
    depth = col("depth")
    levels = [
        when(depth > level, col(name)).otherwise("ALL").alias(name)
        for level, name in enumerate(HIERARCHY)
    ]
    is_article = col("article_id").isNotNull()
    return (
        leaf_totals.repartition(*id_columns)
        .withColumn("depth", explode(sequence(lit(0), lit(len(HIERARCHY)))))
        .groupBy("depth", *levels, *id_columns)
        .agg(*summed_units_and_revenue())
        .groupBy("depth", *HIERARCHY)
        .agg(
            F.sum(when(is_article, col("units"))).alias("units"),
            F.count("customer_id").alias("unique_customers"),
            F.count("article_id").alias("unique_articles"),
            F.sum(when(is_article, col("revenue"))).cast("double").alias("revenue"),
        )
        .withColumnRenamed("index_group_name", "category")
    )


def channel_share_by_department(star: Star) -> DataFrame:
    """Compute revenue by channel and buyer counts by channel usage within each department."""
    channels = {"online": ONLINE, "store": IN_STORE, "unknown": UNKNOWN}
    spend_by_channel = (
        F.sum(when(col("channel_name") == channel, col("price"))).alias(name)
        for name, channel in channels.items()
    )
    customer_spend = (
        star.sales("department_name")
        .withColumn("channel_name", star.channel_name())
        .groupBy("department_name", "customer_id")
        .agg(*spend_by_channel)
    )
    revenue = {name: zero_if_null(F.sum(name)) for name in channels}
    has_online = col("online").isNotNull()
    has_store = col("store").isNotNull()
    return customer_spend.groupBy("department_name").agg(
        *(
            total.cast("double").alias(f"{name}_revenue")
            for name, total in revenue.items()
        ),
        safe_divide(revenue["online"], revenue["online"] + revenue["store"]).alias(
            "online_share"
        ),
        count_if(has_online & ~has_store).alias("online_only_buyers"),
        count_if(has_store & ~has_online).alias("store_only_buyers"),
        count_if(has_online & has_store).alias("both_channel_buyers"),
    )


def top_articles_per_month(star: Star, count: int = TOP_ARTICLES) -> DataFrame:
    """Return monthly top sellers per category with their prior-month rank, even below the cutoff."""
    monthly = star.article_totals("index_group_name", by=[month_start()])
    ranked = running_totals(
        monthly.withColumnRenamed("index_group_name", "category"),
        order=[desc("units"), "article_id"],
        amounts={"rank_no": lit(1)},
        within=["month_start", "category"],
    )
    by_month = Window.partitionBy("article_id").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(by_month), 1) == col(
        "month_start"
    )
    return ranked.select(
        "month_start",
        "category",
        "rank_no",
        "article_id",
        "units",
        col("revenue").cast("double"),
        when(is_consecutive, lag("rank_no").over(by_month)).alias("previous_rank_no"),
    ).where(col("rank_no") <= count)


def article_abc_classes(
    star: Star, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank articles with positive revenue and assign ABC classes by preceding cumulative share."""
    ranked = running_totals(
        star.article_totals().where("revenue > 0"),
        order=[desc("revenue"), "article_id"],
        amounts={"rank_no": lit(1), "earned": col("revenue")},
    )

    def is_preceding_share_below(percent: int) -> Column:
        return (col("earned") - col("revenue")) * 100 < col("earned_total") * percent

    decimals = {
        name: col(name).cast(TOTAL_DECIMAL_TYPE) for name in ("earned", "earned_total")
    }
    return ranked.withColumns(decimals).select(
        "article_id",
        col("revenue").cast("double"),
        "rank_no",
        safe_divide(col("earned"), col("earned_total")).alias("cumulative_share"),
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def article_lifecycle(star: Star) -> DataFrame:
    """Return first, 50%-sold and last sale dates and peak week per article, keeping unsold ones."""
    day = col("transaction_date")
    by_article = Window.partitionBy("article_id")
    daily = star.article_totals(by=[day]).select(
        "article_id",
        day,
        week_start(),
        F.sum("units").over(by_article).alias("units"),
        F.sum("units").over(by_article.orderBy(day)).alias("sold_so_far"),
        col("units").alias("day_units"),
    )
    weekly = daily.groupBy("article_id", "week_start").agg(
        F.sum("day_units").alias("week_units"),
        F.min(day).alias("first_sale"),
        F.max(day).alias("last_sale"),
        F.min(when(col("sold_so_far") * 2 >= col("units"), day)).alias("half_sold_on"),
    )
    lifecycles = weekly.groupBy("article_id").agg(
        F.sum("week_units").alias("units"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.min("half_sold_on").alias("half_sold_on"),
        expr("min_by(week_start, (-week_units, week_start))").alias("peak_week_start"),
        F.max("week_units").alias("peak_week_units"),
    )
    all_articles = star.articles.select("article_id").join(
        lifecycles, "article_id", "left"
    )
    return all_articles.fillna(0, ["units", "peak_week_units"])


def markdown_sales(star: Star) -> DataFrame:
    """Summarize sales below each article's usual price by category and month.

    Only positive prices are included. The usual price is the mode, with ties going to the highest.
    """
    price, units = col("price"), col("units")
    totals_by_price = materialize(
        star.where(price > 0).article_totals(
            "index_group_name", by=[month_start(), "price"]
        )
    )
    modal_prices = (
        totals_by_price.groupBy("article_id", "price")
        .agg(F.sum(units).alias("units"))
        .groupBy("article_id")
        .agg(max_by(price, struct(units, price)).alias("usual_price"))
    )
    discount = col("usual_price") - price
    return (
        lookup(
            totals_by_price,
            modal_prices,
            ["article_id"],
            spread_by=["month_start", "price"],
        )
        .groupBy(col("index_group_name").alias("category"), "month_start")
        .agg(
            F.sum(units).alias("units"),
            F.sum(when(discount > 0, units).otherwise(0)).alias("markdown_units"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum(greatest(discount, lit(0)) * units)
            .cast("double")
            .alias("markdown_amount"),
        )
    )


def price_elasticity(star: Star, min_variance: float = 1e-9) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each product group.

    An observation is an article in two consecutive weeks. ``elasticity`` and ``drift`` are the
    slope and intercept of a least-squares regression of log change in units on log change in mean
    price. Both are null when the variance of the log price changes is below ``min_variance``.
    """
    weekly = star.where(col("price") > 0).article_totals(
        "product_group_name", by=[week_start()]
    )
    by_week = Window.partitionBy("article_id").orderBy("week_start")

    def log_change(value: Column) -> Column:
        return log(value / lag(value).over(by_week))

    observations = weekly.select(
        "product_group_name",
        log_change(safe_divide(col("revenue"), col("units"))).alias("x"),
        log_change(col("units")).alias("y"),
        datediff("week_start", lag("week_start").over(by_week)).alias("days_apart"),
    ).where("days_apart = 7")
    has_price_variance = var_pop("x") >= min_variance
    return observations.groupBy("product_group_name").agg(
        F.count("*").alias("observations"),
        when(has_price_variance, regr_slope("y", "x")).alias("elasticity"),
        when(has_price_variance, regr_intercept("y", "x")).alias("drift"),
    )


def price_outliers(star: Star, factor: int = 10, min_sales: int = 5) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their article's median.

    These prices violate no constraint but distort averages. The comparison uses absolute, nonzero
    prices and the exact lower median, and only covers articles with at least ``min_sales`` sales.
    """
    sales = materialize(star.with_sale_ids().sales().where("price <> 0"))
    abs_price = F.abs("price")
    price_counts = sales.groupBy("article_id", abs_price.alias("size")).count()
    medians = materialize(
        running_totals(
            price_counts, ["size"], {"sales": col("count")}, within=["article_id"]
        )
        .where(f"sales_total >= {min_sales} AND 2 * sales >= sales_total")
        .groupBy("article_id")
        .agg(F.min("size").alias("median_price"))
    )
    median = col("median_price")
    direction = when(abs_price > median * factor, "high").when(
        abs_price * factor < median, "low"
    )
    return (
        lookup(sales, medians, ["article_id"], spread_by=["sale_id"])
        .withColumn("direction", direction)
        .dropna(subset="direction")
        .select(
            "sale_id",
            "article_id",
            "transaction_date",
            "price",
            "median_price",
            "direction",
        )
    )
