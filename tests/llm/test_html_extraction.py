"""Tests for boilerplate removal and article extraction. All pages and comments are synthetic."""

import html
import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelfit.llm import count_exchange, html_extraction, queries
from funnelfit.llm.boilerplate import BoilerplateRule
from funnelfit.llm.html_blocks import ARTICLE, FURNITURE, parse_blocks
from funnelfit.llm.html_extraction import extract_main_text
from funnelfit.llm.suffix_array import PageStream, build_lcp_array, build_suffix_array
from tests.llm.support import get_physical_plan, generate_prose, read_table_rows
from tests.support import collect_by_key


def pages(spark, rows):
    rows = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def extract_texts(spark, rows, **options):
    rows_by_id = collect_by_key(
        extract_main_text(pages(spark, rows), **options), "page_id"
    )
    return [rows_by_id[page_id].text for page_id in range(len(rows))]


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 45))
def test_suffix_and_lcp_arrays_match_naive_sort(tokens, depth):
    order = build_suffix_array(np.array(tokens), depth)
    suffixes = [tokens[i : i + depth] for i in order]
    assert suffixes == sorted(tokens[i : i + depth] for i in range(len(tokens)))
    expected_lcp = [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert build_lcp_array(np.array(tokens), order, depth).tolist() == expected_lcp


def brute_force_page_counts(sites, page_blocks, min_bytes=40):
    """Yield, per page, each block's highest page count at which long substrings cover over half of it."""
    streams, pages_by_substring = [], defaultdict(set)
    for site, blocks in zip(sites, page_blocks):
        tokens = [(None, None, 16)]
        for block_idx, block in enumerate(blocks):
            tokens += [
                (block_idx, phrase, max(len(phrase), 8)) for phrase in block.split(". ")
            ]
            tokens.append((None, None, 16))
        spans = {
            (start, end): (site, *(token[1] for token in tokens[start:end]))
            for start in range(len(tokens))
            for end in range(start + 1, len(tokens) + 1)
            if sum(token[2] for token in tokens[start:end]) >= min_bytes
        }
        for substring in spans.values():
            pages_by_substring[substring].add(len(streams))
        streams.append((tokens, spans))
    for tokens, spans in streams:
        coverage = defaultdict(list)
        for pos, (block, _, size) in enumerate(tokens):
            page_counts = (
                len(pages_by_substring[s])
                for (start, end), s in spans.items()
                if start <= pos < end
            )
            coverage[block] += [max(page_counts, default=0)] * size
        del coverage[None]
        yield [
            sorted(counts, reverse=True)[len(counts) // 2]
            for counts in coverage.values()
        ]


PHRASES = st.sampled_from(["a", "b", "c" * 11, "d" * 25, "e" * 45])
BLOCKS = st.lists(st.lists(PHRASES, min_size=1, max_size=5).map(". ".join), max_size=3)


@given(
    st.lists(st.tuples(st.integers(1, 2), BLOCKS), min_size=1, max_size=6),
    st.integers(1, 70),
)
def test_block_coverage_matches_brute_force(rows, min_bytes):
    sites, blocks = zip(*rows)
    stream = PageStream(
        pa.array(blocks, pa.list_(pa.string())), np.array(sites), min_bytes
    )
    expected = [
        count
        for counts in brute_force_page_counts(sites, blocks, min_bytes)
        for count in counts
    ]
    assert stream.block_cover(stream.pages).tolist() == expected


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_boilerplate_removal_matches_brute_force(spark, monkeypatch, fan_out):
    monkeypatch.setattr(count_exchange, "FAN_OUT", fan_out)
    rng = random.Random(1)
    sites = [i % 3 for i in range(60)]
    phrases = [generate_prose(seed, rng.randint(1, 9))[:-1] for seed in range(90)]
    extras = [[". ".join(rng.choices(phrases, k=n)) for n in (1, 2, 4)] for _ in sites]
    blocks = [[generate_prose(500 + i, 110), *extra] for i, extra in enumerate(extras)]
    template = "<article><p>{}</p><div class=a>{}</div><div class=b>{}</div><div class=c>{}</div>"
    rows = [
        (f"http://{site}.example/", template.format(*texts))
        for site, texts in zip(sites, blocks)
    ]
    expected_blocks = [
        [text for text, n_pages in zip(texts, page_counts) if n_pages < 2]
        for texts, page_counts in zip(blocks, brute_force_page_counts(sites, blocks))
    ]
    assert {1, 2, 3} <= set(map(len, expected_blocks))
    assert extract_texts(spark, rows, shard_pages=4) == [
        " ".join(texts) for texts in expected_blocks
    ]


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<P>a &amp;amp;\n b&#233;&#x21;<BR>c<b>d</b><p>e", ["a &amp; bé! cd", "e"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->a < b', ["a < b"]),
        ('<p title="a>b">c<span class="share-bar">no</span> d</p><img src=x>', ["c d"]),
        ("<ul><li class=ad>no<li>yes</ul></div></div>end", ["yes", "end"]),
        (
            "<form><div class=sidebar-layout><main>yes<form>no</form></main></div></form>",
            ["yes"],
        ),
        (
            "<article><header><h1>t</h1>by</header>yes<article>no</article></article>",
            ["t", "yes"],
        ),
        (
            "<div class='has-sidebar shadow ad-free'>yes<p hidden>no</p><svg/>too",
            ["yes", "too"],
        ),
        ("<form><nav>no</nav><h1>title</h1>the text</form>", ["title", "the text"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="overlong references"
        ),
        ("kept<script>never closed", ["kept"]),
    ],
)
def test_parses_edge_case_markup(source, expected):
    assert [b.text for b in parse_blocks(source) if not b.flags & FURNITURE] == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", '<a b="', "</b>", "<!--", "<nav><main>", "<"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert len(parse_blocks(unit * 100_000)) <= 1


def make_unmarked_page(article, notice, filler):
    """Build a page with no semantic class names, using filler as an ad above and comments below."""
    paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in article)
    return (
        f"<div class=a>{generate_prose(900, 15)}</div><div class=b>{filler}</div>"
        f"<div class=c><div class=d>{notice}</div>{paragraphs}<p>{generate_prose(901, 10)}</p></div>"
        f"<div class=e>What readers say</div>{f'<div class=f>{filler}</div>' * 8}"
    )


@pytest.mark.parametrize(
    "split",
    [
        {"shard_pages": 1},
        {"shard_pages": 7},
        {"shard_pages": 256},
        {"shard_bytes": 9000},
    ],
)
def test_detects_boilerplate_by_repetition_regardless_of_sharding(spark, split):
    articles = [
        [generate_prose(seed, 30), generate_prose(100 + seed, 20)] for seed in range(40)
    ]
    articles[1] = articles[2] = articles[0]
    for paragraphs in articles[10:20]:
        paragraphs.insert(1, generate_prose(902, 25))
    notices = {
        5: generate_prose(903, 12),
        33: generate_prose(903, 12),
        7: generate_prose(904, 12),
    }
    rows = [
        (
            f"http://a.example/{i}",
            make_unmarked_page(article, notices.get(i, ""), generate_prose(200 + i, 9)),
        )
        for i, article in enumerate(articles)
    ]
    rows.append(("http://b.example/", f"<div>{generate_prose(900, 15)}</div>"))
    expected = [*(" ".join(article) for article in articles), generate_prose(900, 15)]
    expected[7] = f"{notices[7]} {expected[7]}"
    assert extract_texts(spark, rows, **split) == expected


@pytest.mark.parametrize("shard_pages", [25, 60, 256])
def test_repeated_block_page_threshold_is_exact(spark, shard_pages):
    rng = random.Random(3)
    blocks = [[] for _ in range(200)]
    for n_pages in [2, 19, 20, 21, 38, 39, 40, 41, 42, 120]:
        for page in rng.sample(blocks, n_pages):
            page.append(n_pages)
    rows = [
        ("http://a.example/", "".join(f"<p>{generate_prose(n, 20)}" for n in page))
        for page in blocks
    ]
    result = extract_main_text(
        pages(spark, rows), BoilerplateRule(least_pages=40), shard_pages
    )
    expected = {
        i: sum(n_pages >= 40 for n_pages in page) for i, page in enumerate(blocks)
    }
    assert {row.page_id: row.n_repeated_blocks for row in result.collect()} == expected


@pytest.mark.parametrize("shard_pages", [9, 256, 1000])
def test_removes_rarely_repeated_notices_from_large_host(spark, shard_pages):
    articles = [
        [generate_prose(1000 + seed, 30), generate_prose(2000 + seed, 20)]
        for seed in range(600)
    ]
    notices = dict.fromkeys(range(0, 600, 100), generate_prose(903, 12))
    notices |= {
        5: generate_prose(904, 12),
        333: generate_prose(904, 12),
        7: generate_prose(905, 12),
    }
    rows = [
        (
            f"http://a.example/{i}",
            make_unmarked_page(
                article, notices.get(i, ""), generate_prose(3000 + i, 9)
            ),
        )
        for i, article in enumerate(articles)
    ]
    expected = [" ".join(article) for article in articles]
    expected[7] = f"{notices[7]} {expected[7]}"
    assert extract_texts(spark, rows, shard_pages=shard_pages) == expected


def test_sharding_deduplicates_rows_and_scales_with_page_size(spark, monkeypatch):
    original_fn = html_extraction._sharded_blocks
    captured = []
    monkeypatch.setattr(
        html_extraction,
        "_sharded_blocks",
        lambda *args: captured.append(original_fn(*args)) or captured[0],
    )
    articles = [generate_prose(seed, 300) for seed in range(24)]
    pages_df = pages(
        spark, [("http://a.example/", f"<p>{article}") for article in articles]
    )
    duplicates_df = (
        pages_df.where("page_id = 0")
        .selectExpr("*", "explode(sequence(1, 3000))")
        .drop("col")
    )
    actual = extract_main_text(
        pages_df.union(duplicates_df), shard_bytes=6000
    ).collect()
    expected = Counter(enumerate(articles)) + Counter({(0, articles[0]): 3000})
    assert Counter((row.page_id, row.text) for row in actual) == expected
    shard_sizes = [
        row["count"] for row in captured[0].groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == 24 and max(shard_sizes) <= 8


def test_removes_notices_and_keeps_quotations_at_any_host_size(spark):
    donation_notice = "Support our work with a small gift today."
    cookie_notice = "This site uses cookies. Fine?"
    disclaimer = generate_prose(901, 14)
    quotation = generate_prose(902, 14)
    hosts = [
        (donation_notice, 5, 5),
        (donation_notice, 2, 2),
        (cookie_notice, 4, 4),
        (cookie_notice, 79, 100),
        (cookie_notice, 2, 300),
    ]
    hosts += [(disclaimer, 16, 300), (quotation, 79, 100), (quotation, 2, 2)]
    rows, expected = [], []
    for host, (repeated_text, n_repeats, n_pages) in enumerate(hosts):
        for i in range(n_pages):
            body = generate_prose(len(rows), 30)
            extra = [repeated_text] * (i < n_repeats)
            article = "<p>".join([body, *extra])
            rows.append(
                (f"http://{host}.example/", f"<article><h2>In short</h2>{article}")
            )
            expected.append(
                " ".join(["In short", body, *extra * (repeated_text == quotation)])
            )
    assert extract_texts(spark, rows) == expected


def test_preserves_near_duplicate_articles_and_repeats_within_an_article(spark):
    rng, repeated_line, articles = random.Random(2), generate_prose(9, 8), []
    for copy_idx in range(60):
        words = generate_prose(1, 240).split()
        for _ in range(4):
            words[rng.randrange(240)] = f"edit{copy_idx}"
        articles.append(
            [" ".join(words[i : i + 80]) + f" {copy_idx}" for i in (0, 80, 160)]
        )
    articles += [[generate_prose(seed, 400), *[repeated_line] * 20] for seed in (2, 3)]
    rows = [
        ("http://a.example/", "<article><p>" + "<p>".join(article))
        for article in articles
    ]
    assert extract_texts(spark, rows) == [" ".join(article) for article in articles]


def test_boilerplate_keywords_in_ids_and_classes_do_not_drop_article_text(spark):
    first = generate_prose(1, 40)
    second = generate_prose(2, 15)
    layouts = [
        '<h1>Title</h1><article class="post topic-social-media"><p>{0}<p>{1}</article>',
        '<article><p>{0}<section id="side-effects"><p>{1}</section></article>',
        '<article><p>{0}<section id="social-history" class="side-effects">{1}</section></article>',
        '<article><h2 id="binary-search" class="search">{0}</h2><p>{1}</article>',
        '<article><pre>{0} <span class="hljs-comment">{1}</span></pre></article>',
        '<article><pre><code>{0} <span class="token comment">{1}</span></code></pre></article>',
        '<article><p>{0}<div id="comments">no</div><p class="a cookie-notice">no<p>{1}</article>',
    ]
    rows = [(None, layout.format(first, second)) for layout in layouts]
    rows.append(
        (
            None,
            f"<article><p>{first}<section><h2>Related work</h2><p>{second}</section>",
        )
    )
    expected = [f"{first} {second}"] * len(layouts) + [f"{first} Related work {second}"]
    assert extract_texts(spark, rows) == expected


def test_extracts_unlabelled_layouts_on_single_page_hosts(spark):
    first = generate_prose(1, 40)
    second = generate_prose(2, 15)
    extra = generate_prose(3, 12)
    layouts = [
        "<div>{2}</div><div><p>{0}<p>{1}</div><div><p>{2}</div>",
        "<div>{2}</div><div><div>{0}</div><div>{1}</div></div><div>{2}</div>",
        "<table><tr><td>{2}<td>{0}<br><br>{1}<td>{2}</table>",
        "<section><p>{0}</section><div class=ad>{2}</div><section><p>{1}</section><p>{2}",
        "<article><p>{0}<p>{1}<div><h3>2 Comments</h3><p>{2}</div></article>",
    ]
    rows = [(None, layout.format(first, second, extra)) for layout in layouts]
    assert extract_texts(spark, rows) == [f"{first} {second}"] * len(layouts)


def test_handles_edge_case_and_long_pages(spark):
    long_text = generate_prose(1, 300_000)
    rows = [
        (None, None),
        ("", ""),
        ("x", "plain"),
        (None, "<nav>menu</nav>"),
        ("a://b", "<p></p>"),
    ]
    rows += [("http://c.example/", f"<p>{long_text}")] * 2
    assert extract_texts(spark, rows) == ["", "", "plain", "", "", long_text, long_text]


def extract_article_text(page):
    article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_report_contains_every_article_and_shuffles_text_once(spark, data_dir):
    result = queries.main_texts(spark, data_dir)
    report = collect_by_key(result, "page_id")
    for page in read_table_rows(data_dir, "pages"):
        text = extract_article_text(page)
        assert report[page["page_id"]][1:4] == (page["url"], text, len(text))
    assert get_physical_plan(result).split("Initial Plan")[0].count("_split_pages") == 1


def test_removes_template_by_repetition_without_semantic_markup(spark, data_dir):
    def get_block_texts(page, flag):
        return tuple(
            block.text for block in parse_blocks(page["html"]) if block.flags & flag
        )

    def exact_match_rate(rule):
        actual = extract_texts(spark, rows, rule=rule)
        return np.mean(
            [text == extract_article_text(page) for text, page in zip(actual, crawl)],
            where=eligible,
        )

    # Nesting would also identify the article, so flatten every section into sibling paragraphs.
    # Single-use templates then look like article text and repeated last lines look like footers,
    # so those pages are excluded from the match rate.
    crawl = read_table_rows(Path(data_dir).with_name("sf0.1"), "pages")
    signatures = [
        (get_block_texts(page, FURNITURE), get_block_texts(page, ARTICLE)[-1])
        for page in crawl
    ]
    counts = Counter(part for pair in signatures for part in pair)
    eligible = [
        counts[template] > 1 == counts[last_block]
        for template, last_block in signatures
    ]
    structural_tags = '</?(nav|article|footer|div class="ad"|div)>'
    rows = [
        (p["url"], re.sub(structural_tags, "<p>", p["html"]).replace(" href=", " x="))
        for p in crawl
    ]
    assert sum(eligible) > 500 and exact_match_rate(BoilerplateRule()) > 0.98
    assert exact_match_rate(BoilerplateRule(least_pages=len(crawl) + 1)) == 0
