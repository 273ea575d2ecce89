"""What is bought together. A basket is all sales of one customer on one day."""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count_distinct,
    count_if,
    element_at,
    expr,
    greatest,
    lit,
    sort_array,
    when,
)

from tillhouse.functions.calendar import month_start
from tillhouse.functions.labels import UNKNOWN
from tillhouse.functions.money import safe_divide, units_and_revenue
from tillhouse.operators import graph
from tillhouse.operators.cooccurrence import PAIR_KEY, ItemGroups, join_item_attributes
from tillhouse.operators.id_numbers import IdEncoder
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.lookup import lookup
from tillhouse.operators.set_similarity import find_similar_pairs
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize

BASKET_KEY = ["customer_id", "transaction_date"]
_ARTICLE_PAIR_RENAMES = {"item_a": "article_a", "item_b": "article_b"}


class Baskets:
    """The distinct articles of every basket, and each article's ``support``, worked out once.

    The ``groups`` hold numbers in place of the article ids. All results name the ids again.
    """

    def __init__(self, star: Star):
        self._numbers = IdEncoder(star.articles.select("article_id"))
        sales = (
            star.with_short_customer_ids()
            .sales()
            .selectExpr(*BASKET_KEY, "article_id AS item")
        )
        self.groups = ItemGroups.of(
            self._numbers.encode(sales, "item"), BASKET_KEY
        ).stored()

    @cached_property
    def support(self) -> DataFrame:
        return materialize(self._numbers.decode(self.groups.support(), "item"))

    def links(self, min_baskets: int) -> DataFrame:
        """Articles ``item_a < item_b`` that have ``shared`` enough baskets."""
        return self._numbers.decode(
            self.groups.pairs(min_baskets), *PAIR_KEY
        ).selectExpr(
            "least(item_a, item_b) AS item_a",
            "greatest(item_a, item_b) AS item_b",
            "shared",
        )

    def pairs(self, min_baskets: int) -> DataFrame:
        """The ``links`` with the supports of both their articles."""
        return _join_item_support(self.links(min_baskets), self.support, min_baskets)

    def sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """Sorted ``items``, two to ``max_size`` articles, that have ``shared`` enough baskets."""
        pairs = _join_item_support(
            self.groups.pairs(min_baskets), self.groups.support(), min_baskets
        )
        found = find_frequent_itemsets(self.groups, pairs, min_baskets, max_size)
        members = found.selectExpr(
            "items AS numbers", "shared", "explode(items) AS item"
        )
        return (
            self._numbers.decode(members, "item")
            .groupBy("numbers", "shared")
            .agg(sort_array(collect_list("item")).alias("items"))
            .select("items", "shared")
        )

    def with_lift(self, pairs: DataFrame) -> DataFrame:
        """Add how many times more often a pair meets than it would by chance."""
        lift = expr("shared / support_a / support_b") * self.groups.count()
        return pairs.withColumn("lift", lift)


def _join_item_support(
    pairs: DataFrame, support: DataFrame, min_baskets: int
) -> DataFrame:
    return join_item_attributes(
        materialize(pairs), support.where(col("support") >= min_baskets)
    )


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("item_a AS src", "item_b AS dst", "shared AS weight")


def basket_profile(star: Star) -> DataFrame:
    """The size and value of baskets by month and channel; ``Mixed`` if their channels differ."""
    # Channels are compared by their place in this list: numbers keep the aggregate in a hash table.
    names = lit(sorted({*star.channel_names.values(), UNKNOWN}))
    place = array_position(names, star.channel_name()).cast("int")
    shared_channel = when(F.min(place) == F.max(place), element_at(names, F.min(place)))
    baskets = (
        star.sales()
        .groupBy(BASKET_KEY)
        .agg(
            *units_and_revenue(),
            count_distinct("article_id").alias("articles"),
            shared_channel.otherwise("Mixed").alias("basket_channel"),
        )
    )
    count = F.count("*")
    return baskets.groupBy(month_start(), "basket_channel").agg(
        count.alias("baskets"),
        safe_divide(F.sum("units"), count).alias("avg_units"),
        safe_divide(F.sum("articles"), count).alias("avg_articles"),
        safe_divide(F.sum("revenue"), count).alias("avg_value"),
        count_if(col("units") == 1).alias("single_unit_baskets"),
        F.max("units").alias("max_units"),
    )


def articles_bought_together(star: Star, min_baskets: int = 5) -> DataFrame:
    """Pairs of articles that share baskets, with their confidence both ways and their lift."""
    baskets = Baskets(star)
    return (
        baskets.with_lift(baskets.pairs(min_baskets))
        .withColumnsRenamed(_ARTICLE_PAIR_RENAMES)
        .selectExpr(
            "article_a",
            "article_b",
            "shared AS pair_baskets",
            "shared / support_a AS confidence_a",
            "shared / support_b AS confidence_b",
            "lift",
        )
    )


def frequent_article_sets(
    star: Star, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Outfits: sets of two to ``max_size`` articles that enough baskets hold in full."""
    sets = Baskets(star).sets(min_baskets, max_size)
    return sets.selectExpr(
        "array_join(items, '|') AS article_ids",
        "size(items) AS set_size",
        "shared AS baskets",
    )


def similar_articles(
    star: Star, threshold: Fraction = Fraction(1, 5), min_buyers: int = 5
) -> DataFrame:
    """Pairs of articles bought by largely the same customers."""
    audiences = star.sales().selectExpr("article_id AS item", "customer_id AS member")
    pairs = find_similar_pairs(audiences, threshold, min_buyers)
    return pairs.withColumnsRenamed(
        {**_ARTICLE_PAIR_RENAMES, "shared": "shared_buyers"}
    )


def article_centrality(
    star: Star, min_baskets: int = 5, iterations: int = 20
) -> DataFrame:
    """Rank articles by their weighted PageRank in the network of joint purchases."""
    edges = _pairs_to_edges(Baskets(star).links(min_baskets))
    return graph.pagerank(edges, iterations).withColumnRenamed("node", "article_id")


def article_families(
    star: Star, min_baskets: int = 3, min_percent: int = 2
) -> DataFrame:
    """Group the sold articles that chains of strong links tie together.

    A link is strong if the shared baskets are at least ``min_percent`` of each article's own.
    """
    baskets = Baskets(star)
    is_strong = col("shared") * 100 >= greatest("support_a", "support_b") * min_percent
    linked = graph.connected_components(
        _pairs_to_edges(baskets.pairs(min_baskets).where(is_strong))
    )
    members = baskets.support.join(
        linked, col("item") == col("node"), "left"
    ).selectExpr("item AS article_id", "coalesce(component, item) AS family_id")
    members = materialize(members)
    sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    families = lookup(members, sizes, ["family_id"], spread_by=["article_id"])
    return families.select("article_id", "family_id", "family_size")


def article_communities(
    star: Star, min_baskets: int = 3, min_lift: float = 2.0, resolution: float = 1.0
) -> DataFrame:
    """Split the network of joint purchases into style communities: one row per linked article.

    Links need a lift, or a basic that turns up in every basket would tie all styles together. A
    community is named after its lowest article id. ``community_departments`` shows how far it
    cuts across the range.
    """
    baskets = Baskets(star)
    links = baskets.with_lift(baskets.pairs(min_baskets)).where(col("lift") >= min_lift)
    members = materialize(
        graph.detect_communities(_pairs_to_edges(links), resolution)
        .withColumnRenamed("node", "article_id")
        .join(star.articles.select("article_id", "department_name"), "article_id")
    )
    summary = members.groupBy("community").agg(
        F.min("article_id").alias("community_id"),
        F.count("*").alias("community_size"),
        count_distinct("department_name").alias("community_departments"),
    )
    return lookup(members, summary, ["community"], spread_by=["article_id"]).select(
        "article_id",
        "department_name",
        "community_id",
        "community_size",
        "community_departments",
    )
