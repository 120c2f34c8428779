"""Tests for URL rule matching, link extraction and alias resolution. All URLs and pages are synthetic."""

import random
from itertools import pairwise

from staywise.llm.url_filters import (
    EXAMPLE_RULES,
    UrlRule,
    find_alias_components,
    apply_url_rules,
    extract_page_links,
    create_rule_table,
    run_url_verdicts,
)
from staywise.operators.rows import literal_table
from tests.llm.support import get_physical_plan, with_colliding_columns
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINKS_SCHEMA = "source string, target string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/a?b#c",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com/de/\n://x", "É.com", "/de/\n://x", "com/de/", "block"),
        ("://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("a.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    urls_df = literal_table(
        spark, [(None, case[0], None) for case in cases], PAGES_SCHEMA
    )
    pages_df = with_colliding_columns(urls_df, "host", "rule")
    extra_rules = [
        UrlRule("block", "tie.test", "/"),
        UrlRule("allow", "TIE.test", "/"),
        UrlRule("block", None, None),
    ]
    rules_df = create_rule_table(spark, [*EXAMPLE_RULES, *extra_rules])
    assert_rows_equal(
        apply_url_rules(pages_df, rules_df).drop("page_id", "reason"),
        [case[1:] for case in cases],
    )
    assert_rows_equal(apply_url_rules(pages_df.limit(0), rules_df.limit(0)), [])


def test_extracts_and_resolves_links_from_html_tags(spark):
    targets_by_html = {
        '<link rel="canonical" href="https://b.test/x?p=1&amp;q=2">': "https://b.test/x?p=1&q=2",
        "<LINK HREF='//b.test/y' REL='Canonical'/>": "http://b.test/y",
        "<link rel=canonical href=/top>": "http://a.test/top",
        '<link rel="canonical" href="../up/./z?k">': "http://a.test/one/up/z?k",
        '<link rel="canonical" href="?page=1">': "http://a.test/one/two/page?page=1",
        "<p>text</p>" * 100_000
        + """<meta http-equiv="Refresh" content="0; URL='z'">""": "http://a.test/one/two/z",
    }
    canonical_tag = '<link rel="canonical" href="/no">'
    ignored_html = [
        f"<!-- {canonical_tag} -->",
        f"<script>'{canonical_tag}'</script>",
        "<link rel=icon href=/no>",
        "<link rel=canonical>",
    ]
    pages = [
        (1, "http://a.test/one/two/page?old", html)
        for html in [*targets_by_html, *ignored_html, "", None]
    ]
    assert_rows_equal(
        extract_page_links(literal_table(spark, pages, PAGES_SCHEMA)).select("target"),
        zip(targets_by_html.values()),
    )


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    rows = [
        (1, "http://short.test/a#top", None),
        (2, "http://mirror.test", '<link rel="canonical" href="HTTP://Hop.test/">'),
        (3, "http://both.test/", None),
        (4, "http://a.com/de/2", '<link rel="canonical" href="http://both.test/">'),
        (5, "http://alone.test/", None),
    ]
    redirects = [
        ("http://short.test/a", "http://hop.test"),
        ("http://hop.test/", "http://a.com/de/1"),
    ]
    redirects += [
        ("http://both.test/", "http://a.org/"),
        (None, "http://alone.test/"),
        (None, "http://a.com/de/1"),
    ]
    pages_df = literal_table(spark, rows, PAGES_SCHEMA)
    redirects_df = literal_table(spark, redirects, LINKS_SCHEMA)
    assert_rows_equal(
        apply_url_rules(
            pages_df, create_rule_table(spark, EXAMPLE_RULES), redirects_df
        ).select("page_id", "verdict", "reason"),
        [
            (1, "block", "blocked alias"),
            (2, "block", "blocked alias"),
            (3, "allow", "allowed alias"),
            (4, "block", "rule"),
            (5, "allow", "default"),
        ],
    )


def test_chain_cycle_and_star_each_form_one_connected_component(strained):
    nodes = [f"{node_id:03}" for node_id in random.Random(1).sample(range(400), 400)]
    chain = nodes[:100]
    cycle = nodes[100:105]
    star = nodes[105:]
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        *((node, max(star)) for node in star),
    ]
    expected_rows = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
    ]
    assert_rows_equal(
        find_alias_components(literal_table(strained, edges, LINKS_SCHEMA)),
        expected_rows,
    )


def test_evaluates_all_sample_pages_without_python_udfs(spark, data_root):
    verdicts_df = run_url_verdicts(spark, f"{data_root}/sf0.01")
    assert verdicts_df.count() == 250 and "Python" not in get_physical_plan(verdicts_df)
