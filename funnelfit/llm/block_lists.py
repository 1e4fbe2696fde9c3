"""Build a candidate block list from a crawl's junk pages, duplicate content and host names.

Each page is reduced map-side to its address, a content digest and a junk flag. Only those features
are shuffled, and only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelfit.functions.sql import case_when, literal, aliased_columns, is_in
from funnelfit.llm.spans import let
from funnelfit.llm.urls import DOMAIN, HOST, PATH
from funnelfit.plans.skew import skew_join
from funnelfit.plans.staging import materialize

# Host name keywords that indicate adult, gambling, drug, spam and advertising sites.
BLOCKED_TERMS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "gambling", "poker"),
    *("pills", "viagra"),
    *("malware", "phishing", "spam", "warez"),
    *("ads", "adserver"),
)

# Matches markup, and elements that hold site boilerplate rather than page content.
_NOT_CONTENT = (
    r"(?is)<(script|style|title|nav|footer|aside)\b.*?(?:</\1\s*+>|\z)"
    r"|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


@dataclass(frozen=True)
class BlockListRule:
    """Criteria for blocking a page or an entire domain.

    Content is junk if less than ``letter_share`` of its characters are letters, or less than
    ``variety_share`` of its word bigrams are distinct. A domain is blocked if its blocked addresses
    number at least ``bad_pages`` and make up at least ``bad_share`` of its addresses.
    """

    letter_share: float = 0.6
    variety_share: float = 0.5
    bad_share: float = 0.8
    bad_pages: int = 5
    terms: tuple[str, ...] = BLOCKED_TERMS


def build_block_list(
    pages_df: DataFrame, rule: BlockListRule = BlockListRule()
) -> DataFrame:
    """Build a block list (``entry``, ``reason``) from pages (``page_id``, ``url``, ``html``).

    An address (domain and path) is listed as ``junk`` or ``copy`` unless it has served original,
    non-junk content at least once. Content is the article text, falling back to the page text.
    Among duplicates, the original has the lowest ``page_id``, with ties broken by lowest address.
    Domains are listed as a ``farm`` of such pages, or for a blocked term in their ``name``.

    Null or empty pages are junk, long pages are not truncated, and pages without a host or path
    produce no address entry. Duplicate rows count once, extra columns are ignored, and empty input
    produces an empty result.
    """
    features_df = materialize(_extract_page_features(pages_df, rule), "page-evidence")
    sort_key = "struct(page_id IS NULL, page_id, address)"
    originals_df = features_df.groupBy("digest").agg(
        *aliased_columns(original=f"min({sort_key}).address")
    )
    reason_expr = case_when(
        {"junk": "min(is_junk)", "copy": "min(is_junk OR address != original)"}
    )
    addresses_df = (
        skew_join(features_df, originals_df, "digest", "inner")
        .groupBy("domain", "address")
        .agg(*aliased_columns(reason=reason_expr))
    )
    addresses_df = materialize(addresses_df, "address-verdicts")
    content_farms_df = (
        addresses_df.groupBy("domain")
        .agg(*aliased_columns(bad="count_if(reason != 'ok')", total="count(*)"))
        .where(f"bad >= {rule.bad_pages} AND bad >= {literal(rule.bad_share)} * total")
    )
    return (
        addresses_df.where("reason != 'ok' AND address != domain")
        .selectExpr("address AS entry", "reason")
        .union(content_farms_df.selectExpr("domain", "'farm'"))
        .union(domains_with_terms(pages_df, rule.terms).selectExpr("entry", "'name'"))
    )


def domains_with_terms(
    pages_df: DataFrame, terms: Iterable[str] = BLOCKED_TERMS
) -> DataFrame:
    """Return crawled domains or parent domains whose first label has a term as a whole word."""
    has_term = (
        f"exists(split(labels[n - 1], '[^a-z]+'), word -> {is_in('word', terms)})"
    )
    last_match_index = f"array_max(filter(sequence(1, size(labels)), n -> {has_term}))"
    domain_expr = f"array_join(slice(labels, {last_match_index}, size(labels)), '.')"
    hosts_df = pages_df.selectExpr(f"{HOST} AS host").distinct()
    entries_df = hosts_df.select(
        *aliased_columns(entry=let(domain_expr, labels=f"split({DOMAIN}, '[.]')"))
    )
    return entries_df.dropna().distinct()


def _extract_page_features(pages_df: DataFrame, rule: BlockListRule) -> DataFrame:
    article_pattern = literal(r"(?is)<article\b.*?(?:</article>|\z)")
    bigram_hashes = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1)))"
    letter_count = rf"length(regexp_replace(text, {literal(r'[^\p{L}\p{M}]++')}, ''))"
    is_junk = (
        f"{letter_count} < {literal(rule.letter_share)} * (length(text) + 1 - size(words)) "
        f"OR size(array_distinct({bigram_hashes})) < {literal(rule.variety_share)} * size(words)"
    )
    features_expr = let(
        f"array(struct(sha1(text) AS digest, {is_junk} AS is_junk))",
        part=f"coalesce(nullif(regexp_extract(html, {article_pattern}, 0), ''), html)",
        visible=f"regexp_replace(part, {literal(_NOT_CONTENT)}, ' ')",
        words=rf"regexp_extract_all(visible, {literal(r'\S++')}, 0)",
        text="array_join(words, ' ')",
    )
    return (
        pages_df.selectExpr(
            "bigint(page_id) AS page_id",
            f"{HOST} AS host",
            f"{PATH} AS path",
            "coalesce(html, '') AS html",
        )
        .selectExpr("*", f"{DOMAIN} AS domain")
        .where("domain != ''")
        .selectExpr(
            "page_id", "domain", "domain || path AS address", f"inline({features_expr})"
        )
    )
