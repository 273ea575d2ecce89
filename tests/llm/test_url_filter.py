"""Test URL filter rules and aliases. All hosts and pages are synthetic."""

import re

from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpora import assert_matches_sql, table
from tillhouse.llm import queries, result_sql
from tillhouse.llm.url_filter import extract_url_aliases, filter_urls

CONFLICTING_COLUMNS = ("host", "path", "rule", "address", "verdict", "tag", "link")
RULES = [
    ("block", "BAD.test", "/"),
    ("allow", "ok.bad.test", None),
    ("block", "ok.bad.test", "/x"),
    *((action, "tie.test", "/") for action in ("block", "allow", "block")),
    (None, "plain.test", "/"),
    ("block", None, "/"),
]


def run_url_filter(spark, pages, rules=RULES, aliases=()):
    return filter_urls(
        table(spark, "page_id bigint, url string", pages, CONFLICTING_COLUMNS),
        table(
            spark,
            "action string, host string, path string",
            rules,
            ("domain", "allows"),
        ),
        table(spark, "source string, target string", aliases, ("url",)),
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/x" * 100_000
    cases = [
        ("http://A.Bad.test/p?q=/r#s", "a.bad.test", "/p", "bad.test/", "block"),
        ("https://ok.bad.test", "ok.bad.test", "", "ok.bad.test", "allow"),
        (
            f"https://ok.bad.test{long_path}",
            "ok.bad.test",
            long_path,
            "ok.bad.test/x",
            "block",
        ),
        ("https://notbad.test/?u=http://bad.test/", "notbad.test", "/", None, "allow"),
        ("https://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        ("https://Ä.plain.test/a\n", "Ä.plain.test", "/a\n", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "bad.test/", "bad.test/")),
    ]
    verdicts_df = run_url_filter(spark, [(None, url) for url, *_ in cases])
    assert_same_rows(
        collect_tuples(verdicts_df, "host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, no_broadcasts):
    hops = [f"http://hop{n}.test/" for n in (3, 1, 4, 2, 5)]
    aliases = [
        *zip(hops, hops[1:]),
        (hops[-1], hops[0]),
        (hops[2], "http://bad.test/uncrawled"),
    ]
    aliases += [("http://ok.bad.test/", hops[0]), ("http://a.test/", "http://b.test/")]
    aliases += [
        aliases[0],
        (None, hops[0]),
        ("junk", hops[0]),
        ("junk", "http://a.test/"),
    ]
    pages = [hops[0], "https://HOP5.test:443?utm_source=x#top", f"{hops[0]}?page=2"]
    pages += ["http://ok.bad.test/", "http://a.test/", "junk", None]
    actual = sorted(
        collect_tuples(run_url_filter(spark, list(enumerate(pages)), aliases=aliases))
    )
    assert [row[4:] for row in actual] == [("block", "bad.test/")] * 2 + [
        ("allow", None)
    ] * 5


def test_hot_url_and_large_alias_group_do_not_skew_partitions(
    spark, no_broadcasts, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parked_urls = [f"http://parked{n}.test/" for n in range(2000)]
    pages = [
        (None, url) for url in [*parked_urls, *parked_urls[:1] * 2000, *[None] * 2000]
    ]
    verdicts_df = run_url_filter(
        spark, pages, aliases=[(url, "http://bad.test/") for url in parked_urls]
    )
    partition_counts = (
        verdicts_df.groupBy(spark_partition_id(), "verdict").count().collect()
    )
    assert (
        sum(row["count"] for row in partition_counts if row.verdict == "block") == 4000
    )
    assert sum(row["count"] for row in partition_counts) == 6000
    assert max(row["count"] for row in partition_counts) < 1500


def test_extracts_and_resolves_canonical_links_and_meta_refreshes(spark):
    target_by_html = {
        '<link rel="canonical" href="http://o.test/?a=1&amp;b=2">': "http://o.test/?a=1&b=2",
        "<LINK HREF='../up/./x.html' REL=canonical>": "https://s.test/a/up/x.html",
        '<link rel="canonical" href="/">': "https://s.test/",
        '<meta http-equiv="Refresh" content="0; URL=\'//o.test/b\'">': "https://o.test/b",
        '<meta content="5;url=?p=2" http-equiv=refresh>': "https://s.test/a/b/c?p=2",
        '<!-- <link rel="canonical" href="/old"> --><link rel="icon" href="/i">': None,
        "<script>'<link rel=canonical href=/s>'</script>"
        + "<p>long</p>" * 50_000: None,
        "": None,
        None: None,
    }
    rows = [("https://s.test/a/b/c?q", html) for html in target_by_html] + [
        (None, next(iter(target_by_html)))
    ]
    aliases_df = extract_url_aliases(
        table(spark, "url string, html string", rows, CONFLICTING_COLUMNS)
    )
    assert sorted(collect_tuples(aliases_df, "target")) == sorted(
        zip(filter(None, target_by_html.values()))
    )


def test_handles_empty_input_tables(spark):
    assert collect_tuples(
        run_url_filter(spark, [(1, "http://a.test/")], rules=[]), "verdict"
    ) == [("allow",)]
    assert run_url_filter(spark, []).collect() == []


def test_url_verdicts_query_matches_reference_sql(spark, chain, chain_db):
    assert_matches_sql(
        queries.url_verdicts(spark, chain), chain_db, result_sql.URL_VERDICTS
    )
