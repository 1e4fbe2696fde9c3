"""Test that the Bloom filter cascade is exact over its key universe and rules override the blocklist."""

import re

import pytest

from funnelfit.llm import queries, url_filter
from funnelfit.llm.block_lists import (
    BLOCKED_TERMS,
    domains_with_terms,
    build_block_list,
)
from funnelfit.llm.bloom_cascade import build_cascade, hashed_key
from funnelfit.llm.tables import PAGES
from funnelfit.llm.url_filter import UrlRule, classify_urls
from tests.llm.support import get_physical_plan, generate_prose, read_table_rows
from tests.support import assert_same_rows, collect_by_key, frame


def pages(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    ).coalesce(2)


def make_blocklist_df(spark, entries):
    return spark.createDataFrame(
        [(entry,) for entry in entries], "entry string"
    ).coalesce(1)


def test_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(200_000).selectExpr(
        "id", f"array({hashed_key('string(id)')}) AS keys"
    )
    blocked_keys_df = universe_df.where("id % 20 = 0").selectExpr("inline(keys)")
    cascade = build_cascade(
        blocked_keys_df.union(blocked_keys_df), universe_df.selectExpr("inline(keys)")
    )
    assert len(cascade.levels) > 3
    assert sum(level.bits.nbytes for level in cascade.levels) < 2 * 10_000
    assert cascade.mark_listed(universe_df).where("listed != (id % 20 = 0)").isEmpty()


@pytest.mark.parametrize("most_bytes", [0, 2**20])
def test_classifies_urls_by_rules_and_blocklist(spark, most_bytes):
    long_host = "a." * 50_000 + "bad.net"
    expected = {
        None: ("", "", None, "allow"),
        "bad.net/x": ("", "", None, "allow"),
        "http://WWW.Éx.ORG/A?b#c": ("www.Éx.org", "/A", "org/", "allow"),
        "http://example.org?to=http://x/es/": ("example.org", "", None, "allow"),
        "http://m.example.org/en/12": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://bad.com/fr/x": ("bad.com", "/fr/x", "com/fr/", "allow"),
        "http://a.bad.com/en": ("a.bad.com", "/en", None, "block"),
        "http://me@bad.net.:80/": ("me@bad.net.:80", "/", None, "block"),
        "http://notbad.net/": ("notbad.net", "/", None, "allow"),
        "http://ok.net/One#top": ("ok.net", "/One", None, "block"),
        "http://ok.net/one": ("ok.net", "/one", None, "allow"),
        f"http://{long_host}": (long_host, "", None, "block"),
    }
    blocklist_df = make_blocklist_df(
        spark, ["bad.net", "BAD.com", "bad.com", "ok.net/One", None, ""]
    )
    classified_df = classify_urls(
        pages(spark, expected), blocklist_df, queries.CRAWL_RULES, most_bytes
    )
    rows = collect_by_key(classified_df, "page_id")
    assert [rows[page_id][1:5] for page_id in sorted(rows)] == list(expected.values())
    assert ("Join" in get_physical_plan(classified_df)) == (most_bytes == 0)


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "a.net", "/"), UrlRule("allow", "net", "/ab")]
    classified_df = classify_urls(
        pages(spark, ["http://a.net/abc"]), make_blocklist_df(spark, []), rules
    )
    assert classified_df.first()[3:] == ("a.net/", "block", False)


def test_blocked_terms_match_only_whole_words(spark):
    urls = [
        "http://m.casino-win.example/",
        "http://roads.example/",
        "http://x.example/casino",
    ]
    assert domains_with_terms(pages(spark, urls)).collect() == [("casino-win.example",)]


def test_blocklist_matches_domains_with_many_labels(spark):
    deep_domain = "a." * 300 + "net"
    pages_df = pages(
        spark, [f"http://b.{deep_domain}/x", f"http://{deep_domain[2:]}/x"]
    )
    rows = collect_by_key(
        classify_urls(pages_df, make_blocklist_df(spark, [deep_domain])), "page_id"
    )
    assert (rows[0].verdict, rows[1].verdict) == ("block", "allow")


@pytest.mark.usefixtures("skewed")
def test_blocklist_includes_spam_duplicates_and_content_farms_but_not_originals(spark):
    def make_html(text, menu="Home"):
        return f"<nav>{menu}</nav><article><p>{text}</article>"

    # The spam samples are synthetic.
    crawled_pages = [
        ("http://good.net/first", make_html(generate_prose(1))),
        ("http://GOOD.net:80/first?again", make_html(generate_prose(1))),
        ("http://good.net/long", make_html(generate_prose(2, 200_000))),
        ("http://good.net/mended", None),
        ("http://good.net/mended", make_html(generate_prose(3))),
        ("http://good.net/symbols", make_html("$$$ 1234 ### win")),
        ("http://good.net/stuffed", make_html("best cheap deal " * 40)),
        ("http://good.net", ""),
        ("http://other.net/lifted", make_html(f"<b>{generate_prose(1)}</b>", "Start")),
        *((f"http://farm.net/{i}", make_html(generate_prose(3))) for i in range(30)),
        ("http://m.free-bets.net/", make_html(generate_prose(4))),
        (None, None),
    ]
    rows = [(page_id, *row) for page_id, row in enumerate(crawled_pages)]
    expected = [
        ("good.net/symbols", "junk"),
        ("good.net/stuffed", "junk"),
        ("farm.net", "farm"),
    ]
    expected += [("other.net/lifted", "copy"), ("free-bets.net", "name")]
    expected += [(f"farm.net/{i}", "copy") for i in range(30)]
    assert_same_rows(build_block_list(frame(spark, PAGES, rows + rows[3:])), expected)


def test_report_matches_exact_set_lookup(spark, data_dir, monkeypatch):
    cascades = []
    monkeypatch.setattr(
        url_filter,
        "build_cascade",
        lambda *args: cascades.append(build_cascade(*args)) or cascades[0],
    )
    report = collect_by_key(queries.url_verdicts(spark, data_dir), "page_id")
    blocklist = dict(build_block_list(PAGES.load(spark, data_dir)).collect())
    assert len(cascades[0].levels) > 1 and {"junk", "name"} <= set(blocklist.values())
    for page in read_table_rows(data_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.CRAWL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        domains = (host.split(".", i)[-1] for i in range(host.count(".") + 1))
        in_blocklist = not blocklist.keys().isdisjoint([host + path, *domains])
        assert in_blocklist or not {*re.findall("[a-z]+", host)} & {*BLOCKED_TERMS}
        blocklist_outcome = (None, "block" if in_blocklist else "allow")
        outcome = max(
            matching_rules, key=lambda match: len(match[0]), default=blocklist_outcome
        )
        assert report[page["page_id"]][1:] == (host, path, *outcome, in_blocklist)
