"""Queries that run each corpus operator on a full table and summarise its output for comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelfit.functions.sql import literal, aliased_columns, is_in
from funnelfit.llm import (
    decontamination,
    pieces,
    quality_rules,
    secret_scan,
    simhash,
    whitening,
)
from funnelfit.llm.block_lists import build_block_list
from funnelfit.llm.html_extraction import extract_main_text
from funnelfit.llm.language_model import score_documents
from funnelfit.llm.lexical_search import rank_documents
from funnelfit.llm.personal_data import find_personal_data
from funnelfit.llm.personal_kinds import BASE_KINDS
from funnelfit.llm.quality_classifier import train_and_score_corpus
from funnelfit.llm.spans import count_where, format_spans
from funnelfit.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    PAGES,
    load_and_repartition,
)
from funnelfit.llm.url_filter import UrlRule, classify_urls

CRAWL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    docs = load_and_repartition(DOCUMENTS, spark, data_dir)
    return pieces.encode(docs, pieces.load_model(spark), decoded=True).select(
        "doc_id",
        *aliased_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(concat_ws(' ', CAST(ids AS array<string>)), 256)",
            decoded_sha256="sha2(decoded, 256)",
            spanned_bytes="bigint(element_at(offsets, -1) - offsets[0])",
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and its results for the base and full rule sets."""
    is_base_rule = is_in("rule", (rule.signal for rule in quality_rules.BASE_RULES))
    return quality_rules.evaluate_rules(
        load_and_repartition(DOCUMENTS, spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"exists(failed_rules, rule -> {is_base_rule}) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.find_near_duplicates(
        load_and_repartition(DOCUMENTS, spark, data_dir)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, listing overlaps as ``item:start:end:edits``."""
    docs = load_and_repartition(DOCUMENTS, spark, data_dir)
    benchmark = BENCHMARK.load(spark, data_dir)
    overlaps_expr = (
        "transform(overlaps, o -> concat_ws(':', o.item_id, o.start, o.end, o.edits))"
    )
    return decontamination.detect_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        *aliased_columns(
            n_items="bigint(size(overlaps))",
            overlaps=f"array_join({overlaps_expr}, ',')",
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets, with counts of live and widely copied (example) secrets.

    A document's source is treated as the owner of its secrets.
    """
    kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    return secret_scan.find_secrets(
        load_and_repartition(DOCUMENTS, spark, data_dir)
    ).select(
        "doc_id",
        *aliased_columns(
            **_span_digests("secrets", kinds),
            n_live=count_where("secrets", "s.status = 'live'"),
            n_examples=count_where("secrets", "s.status = 'example'"),
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score log-probability and perplexity with a trigram model trained on 6/7 of the documents."""
    scores_df = score_documents(load_and_repartition(DOCUMENTS, spark, data_dir))
    return scores_df.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(load_and_repartition(PAGES, spark, data_dir)).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_repeated_blocks"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``CRAWL_RULES``, falling back to a crawl-derived blocklist."""
    block_list = build_block_list(load_and_repartition(PAGES, spark, data_dir))
    return classify_urls(PAGES.load(spark, data_dir), block_list, CRAWL_RULES)


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document."""
    pii_df = find_personal_data(load_and_repartition(DOCUMENTS, spark, data_dir))
    digests = _span_digests("found", [kind.name for kind in BASE_KINDS])
    return pii_df.toDF("doc_id", "found").select("doc_id", *aliased_columns(**digests))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality from a weakly supervised classifier."""
    _, scores_df = train_and_score_corpus(
        load_and_repartition(DOCUMENTS, spark, data_dir)
    )
    return scores_df


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    docs = load_and_repartition(DOCUMENTS, spark, data_dir)
    benchmark = BENCHMARK.load(spark, data_dir)
    return rank_documents(docs, benchmark, k=20)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize finite embeddings to steps of 1/64 and whiten them onto the top 16 components.

    Returns one row per embedding and component. ``deviation`` is n squared times the squared
    distance from the mean, or null on 64-bit overflow.
    """
    grid = whitening.QuantizationGrid(scale=64, offset=1_000_000)
    vectors = whitening.select_valid_vectors(
        load_and_repartition(EMBEDDINGS, spark, data_dir), grid
    )
    model = whitening.fit_whitening(vectors, components=16)
    variance_ratios = ", ".join(
        literal(variance / model.total_variance) for variance in model.variances
    )
    components_df = model.apply(vectors).selectExpr(
        "vec_id", "deviation", "posexplode(whitened)"
    )
    return components_df.select(
        "vec_id",
        *aliased_columns(
            component="pos + 1",
            n=f"{model.n}L",
            deviation="deviation",
            whitened="col",
            explained=f"double(array({variance_ratios})[pos])",
            identity_error=literal(model.identity_error()),
        ),
    )


def _span_digests(spans_col: str, base_kinds: Sequence[str]) -> dict[str, str]:
    base_spans = f"filter({spans_col}, s -> {is_in('s.kind', base_kinds)})"
    return {
        **{
            f"n_{kind}": count_where(spans_col, f"s.kind = {literal(kind)}")
            for kind in base_kinds
        },
        "base_sha256": f"sha2({format_spans(base_spans)}, 256)",
        "spans": format_spans(spans_col),
        "n_spans": f"bigint(size({spans_col}))",
    }
