"""All pages and URLs in these tests are synthetic."""

import random
import re

from tests.llm.support import write_tables, add_conflicting_columns
from tests.support import assert_rows, read_source_rows
from weirhouse.llm.components import connected_components
from weirhouse.llm.queries import url_verdicts
from weirhouse.llm.urls import RULE_SCHEMA, apply_url_rules
from weirhouse.sources.schemas import create_literal_table, strings

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
RULES = {
    **dict.fromkeys(["org/", "com/fr/"], "allow"),
    **dict.fromkeys(["example.org/es/", "example.org/en/1", "com/de/"], "block"),
}


def build_expected_verdict(page_id, url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in RULES
        for domain, slash, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    rule = max(matching_rules, key=len, default=None)
    return page_id, host, path, rule, RULES.get(rule, "allow"), None


def make_canonical_html(target_url):
    return f'<head><link href="{target_url}" rel="canonical"></head>'


def test_longest_matching_rule_takes_precedence(strained, tmp_path):
    urls = [
        "https://WWW.Example.ORG/es/a?x=/en/",
        "http://example.org/en/10#top",
        "http://example.org/EN/1",
        "http://badexample.org/es/",
        "http://example.org",
        "http://example.org?q=/es/",
        "http://example.org:80/es/",
        "http://Ä.com/de/\nx",
        "see x://com/fr/ or y://org/",
        "http://" + "a." * 50_000 + "com/de/",
        "example.org/es/",
        "",
        None,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    pages_df = create_literal_table(
        strained, [(*row, None) for row in rows], PAGE_SCHEMA
    )
    data_dir = write_tables(
        tmp_path,
        pages=add_conflicting_columns(pages_df, "host path rule verdict address node"),
    )
    assert_rows(
        url_verdicts(strained, data_dir), [build_expected_verdict(*row) for row in rows]
    )


def test_sample_pages_match_reference_implementation(spark, sample_dir):
    expected = [
        build_expected_verdict(row["page_id"], row["url"])
        for row in read_source_rows(sample_dir, "pages")
    ]
    assert_rows(url_verdicts(spark, sample_dir), expected)


def test_block_propagates_to_aliases_but_stops_at_allowlisted_urls(spark):
    rules = [
        ("good.test", "/", "allow"),
        *((host, "/", "block") for host in ("spam.test", "good.test", None)),
    ]
    cases = [
        (
            "http://a.test/1",
            make_canonical_html("https://SPAM.test/x#top"),
            "block",
            "spam.test/x",
        ),
        (
            "http://a.test/d/e/2",
            "<LINK REL=canonical HREF=../.././1>",
            "block",
            "spam.test/x",
        ),
        (
            "http://b.test",
            '<meta http-equiv="Refresh" content="0; URL=\'//a.test/d/e/2\'">',
            "block",
            "spam.test/x",
        ),
        ("http://c.test/?a=1&b=2", None, "block", "spam.test/x"),
        ("http://c.test/", make_canonical_html("?a=1&amp;b=2"), "block", "spam.test/x"),
        ("http://spam.test/y", make_canonical_html("http://d.test/"), "block", None),
        ("https://d.test", "", "block", "spam.test/y"),
        ("http://good.test/", make_canonical_html("http://spam.test/x"), "allow", None),
        ("http://e.test/", make_canonical_html("http://good.test/"), "allow", None),
        (
            "http://f.test/",
            f"<!-- {make_canonical_html('http://spam.test/x')} -->",
            "allow",
            None,
        ),
        (
            "http://f.test/g",
            '<link rel="icon" href="http://spam.test/x">' + make_canonical_html("/"),
            "allow",
            None,
        ),
        (None, make_canonical_html("http://spam.test/x"), "allow", None),
    ]
    pages_df = create_literal_table(
        spark, [(page_id, *case[:2]) for page_id, case in enumerate(cases)], PAGE_SCHEMA
    )
    redirects = [("http://c.test/?a=1&b=2", "http://b.test/"), ("http://f.test/", None)]
    verdicts_df = apply_url_rules(
        pages_df,
        create_literal_table(spark, rules, RULE_SCHEMA),
        create_literal_table(spark, redirects, strings("url", "location")),
    )
    expected = [(page_id, *case[2:]) for page_id, case in enumerate(cases)]
    assert_rows(verdicts_df.select("page_id", "verdict", "blocked_alias"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_url_rules(
            create_literal_table(spark, [], PAGE_SCHEMA),
            create_literal_table(spark, [], RULE_SCHEMA),
        ).collect()
        == []
    )


def test_connected_components_on_long_chain_and_large_star_graphs(strained):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 3000)),
        (5000, None),
        (5001, 5001),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 1000) for node in range(1001, 3000)),
    ]
    assert_rows(
        connected_components(
            create_literal_table(strained, edges, {"x": "bigint", "y": "bigint"})
        ),
        expected,
    )


def test_node_reachable_by_multiple_paths_is_not_duplicated(spark):
    cycle_edges = [(0, 1), (0, 2), (1, 4), (3, 4), (2, 5), (3, 5)]
    components_df = connected_components(
        create_literal_table(spark, cycle_edges, {"x": "bigint", "y": "bigint"})
    )
    assert_rows(components_df, [(node, 0) for node in range(1, 6)])
