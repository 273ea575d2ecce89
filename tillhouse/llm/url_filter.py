"""URL allowlist and blocklist filtering that also blocks the aliases of blocked pages.

URLs linked by redirects or canonical links are grouped into connected components. Blocking one URL
blocks its whole component, except for URLs that a rule explicitly allows.
Only built-in Spark functions are used. Pages may be heavily skewed towards one domain, URL or
component, so every join either broadcasts a size-checked table or salts its hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tillhouse.llm.corpus import releasing_shuffles
from tillhouse.operators.graph import connected_components
from tillhouse.operators.lookup import HotKeys, fits_broadcast, lookup
from tillhouse.sources.scratch import materialize

# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid)(=|$)"

# Also match comments and scripts, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link\b.*\srel\s*=\s*["']?\s*canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH_URL_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^\s"']+)"""
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def _normalize_url(url: Column, host: Column, path: Column) -> Column:
    """Normalize a URL so that equivalent forms share one key, or return null if it has no host.

    Strips the scheme, user info, default port, trailing host dot, fragment and tracking parameters.
    """
    authority = regexp_replace(host, r"^.*@|\.?(:(80|443)?)?$", "")
    query_params = split(regexp_extract(url, r"://[^?#]*+(?:\?([^#]*))?", 1), "&")
    query = array_join(
        F.filter(query_params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)),
        "&",
    )
    return when(
        authority != "", concat(authority, greatest(path, lit("/")), lit("?"), query)
    )


def _with_url_parts(rows: DataFrame) -> DataFrame:
    url = col("url")
    parsed = rows.withColumns({"host": url_host(url), "path": url_path(url)})
    return parsed.withColumn("address", _normalize_url(url, col("host"), col("path")))


def _resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    origin = regexp_extract(base_url, r"^(.*?://[^/?#]*)", 1)
    base_dir = greatest(regexp_extract(url_path(base_url), r"(?s)^(.*/)", 1), lit("/"))
    link_path, suffix = (
        regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    path = when(link.startswith("/"), link_path).otherwise(concat(base_dir, link_path))
    segments = aggregate(split(path, "/"), array().cast("array<string>"), apply_segment)
    return (
        when(link.rlike(r"^[A-Za-z][\w+.-]*:"), link)
        .when(link.startswith("//"), concat(substring_index(base_url, "//", 1), link))
        .when(link.startswith("#"), base_url)
        .when(link.startswith("?"), concat(origin, url_path(base_url), link))
        .otherwise(concat(origin, array_join(segments, "/"), suffix))
    )


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` URLs for each canonical link or meta refresh in ``html``.

    Relative links are resolved against the page's ``url``. Null or empty pages produce no rows.
    """
    tags = explode(regexp_extract_all("html", lit(_TAG_PATTERN), 1)).alias("tag")
    tag = col("tag")
    link = when(
        tag.rlike(_CANONICAL_LINK_PATTERN), regexp_extract(tag, _HREF_PATTERN, 1)
    ).when(
        tag.rlike(_META_REFRESH_PATTERN), regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
    )
    return (
        pages.select(col("url").alias("source"), tags)
        .withColumn("link", replace(link, lit("&amp;"), lit("&")))
        .where("link <> '' AND source IS NOT NULL")
        .select("source", _resolve_link(col("source"), col("link")).alias("target"))
    )


def _with_row_ids(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a unique ``row`` id that distinguishes even duplicate rows."""
    return materialize(rows.withColumn("row", monotonically_increasing_id()))


def _look_up(
    rows: DataFrame,
    table: DataFrame,
    *on: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    # URLs compress so well that Spark's file-size estimate would let it broadcast oversized tables.
    table = table if fits_broadcast(table) else table.hint("merge")
    return lookup(rows, table, on, how, spread_by=["row"], hot=hot)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``allows`` flag for each matched ``host`` and ``path``.

    Each URL is exploded into its parent domains, then into path prefixes with the lengths of each
    domain's rule paths. Both steps are equi-joins, which avoids a cross product between a domain's
    pages and its potentially millions of rules.
    """
    action = col("action")
    action_error = raise_error(concat(lit("a rule must allow or block, not "), action))
    rules = materialize(
        rules.dropna(subset=["host", "action"])
        .groupBy(
            url_host(concat(lit("://"), "host")).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
        )
        .agg(
            bool_or(
                when(action.isin("allow", "block"), action == "allow").otherwise(
                    action_error
                )
            ).alias("allows")
        )
    )
    prefix_lengths = materialize(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )
    max_labels = prefix_lengths.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    parent_domains_sql = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    rule = concat("domain", "prefix")
    precedence = struct(length(rule), "allows", length("domain"), rule.alias("rule"))
    return (
        urls.withColumn("domain", explode(array_distinct(expr(parent_domains_sql))))
        .transform(_look_up, prefix_lengths, "domain")
        .withColumn("length", explode("lengths"))
        .where("length <= char_length(path)")
        .withColumn("prefix", expr("left(path, length)"))
        .transform(_look_up, rules, "domain", "prefix")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.allows")
    )


def _propagate_blocks(blocked_urls: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``address`` blocked directly or via an alias, with its minimum ``alias_rule``."""
    direct_blocks = blocked_urls.dropna(subset="address").groupBy("address")
    direct_blocks = materialize(direct_blocks.agg(F.min("rule").alias("alias_rule")))
    min_rule = F.min("alias_rule").alias("alias_rule")
    component_rules = materialize(
        direct_blocks.join(components, "address").groupBy("component").agg(min_rule)
    )
    inherited_blocks = lookup(
        components, component_rules, ["component"], spread_by=["address"]
    )
    return (
        direct_blocks.unionByName(inherited_blocks.drop("component"))
        .groupBy("address")
        .agg(min_rule)
    )


def filter_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Label each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    ``rules`` has an ``action`` (allow or block), a ``host`` and a ``path``. A rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. The longest rule takes
    precedence; ties prefer allow, then the longer host. ``aliases`` has ``source`` and ``target``
    URLs, e.g. from crawler redirects or ``extract_url_aliases``; they need not appear in ``pages``.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule`` or null, and the ``verdict``. The
    verdict is the matched rule's action. An unmatched page is blocked if a rule blocks any of its
    aliases (reported in ``alias_rule``) and allowed otherwise. A null URL or one without ``://``
    has an empty host and path and no aliases. Each input row produces one output row, even with a
    null or duplicate id. Rules with a null host or action, aliases with a null source or target,
    and extra columns are ignored. Any input may be empty.
    """
    with releasing_shuffles(pages.sparkSession):
        pages = _with_row_ids(
            _with_url_parts(pages.select("page_id", "url")).drop("url")
        )
        edge_cols = col("source"), col("target")
        aliases = _with_row_ids(aliases.select(*edge_cols).dropna())
        alias_urls = _with_url_parts(
            aliases.select("row", explode(array(*edge_cols)).alias("url"))
        )
        urls = pages.drop("page_id").unionByName(alias_urls.drop("url"))
        rule_matches = materialize(_match_rules(urls, rules))

        address_cols = (
            _normalize_url(url, url_host(url), url_path(url)) for url in edge_cols
        )
        components = connected_components(
            aliases.select(*address_cols).toDF("src", "dst").distinct()
        )
        hot_keys = HotKeys(urls, ["host", "path"], ["address"])
        blocked_urls = _look_up(
            urls, rule_matches.where("NOT allows"), "host", "path", hot=hot_keys
        )
        propagated_blocks = materialize(
            _propagate_blocks(blocked_urls, components.toDF("address", "component"))
        )

    pages_with_rules = _look_up(
        pages, rule_matches, "host", "path", how="left", hot=hot_keys
    )
    return _look_up(
        pages_with_rules, propagated_blocks, "address", how="left", hot=hot_keys
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "IF(coalesce(allows, alias_rule IS NULL), 'allow', 'block') AS verdict",
        "IF(rule IS NULL, alias_rule, NULL) AS alias_rule",
    )
