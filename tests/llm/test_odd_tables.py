"""Tests every operator and stage on empty tables, nulls, duplicates and column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from funnelfit.llm import pieces, quality_rules
from funnelfit.llm.block_lists import build_block_list
from funnelfit.llm.decontamination import detect_contamination
from funnelfit.llm.html_extraction import extract_main_text
from funnelfit.llm.language_model import score_documents
from funnelfit.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_span_classifier,
)
from funnelfit.llm.quality_classifier import train_and_score_corpus, train_quality_model
from funnelfit.llm.secret_scan import find_secrets
from funnelfit.llm.simhash import find_near_duplicates
from funnelfit.llm.tables import BENCHMARK, DOCUMENTS
from funnelfit.llm.url_filter import classify_urls
from funnelfit.sources.store import read_stored_table
from tests.llm.support import generate_prose
from tests.support import (
    assert_same_rows,
    collect_by_key,
    frame,
    simulate_executor_loss,
    write,
)

CONFLICTING_COLUMNS = """
    row doc_key words lines n_words kept failed_rules fingerprint keeper overlaps secrets owner
    changed candidates found held_out score features label site shard host path listed ids i m
""".split()

OPERATORS = {
    "pieces": lambda df: pieces.encode(df, pieces.load_model(df.sparkSession)),
    "rules": quality_rules.evaluate_rules,
    "duplicates": find_near_duplicates,
    "leaks": lambda df: detect_contamination(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
    "secrets": find_secrets,
    "language model": score_documents,
    "extraction": extract_main_text,
    "urls": lambda df: classify_urls(df, build_block_list(df)),
    "personal data": find_personal_data,
    "redaction": lambda df: redact_personal_data(df, train_span_classifier(df)),
    "decoding": lambda df: pieces.decode(
        df.withColumn("ids", F.array("n_chars")), pieces.load_model(df.sparkSession)
    ),
    "classifier": lambda df: train_quality_model(df).score(df),
    "grading": lambda df: train_and_score_corpus(df)[1],
}
# Fake credential, used only for testing.
SECRET = "password=Zq7Lm2Xv9Tr4Kp8W"
ROWS = [
    *[(1, generate_prose(1), "en", "web", len(generate_prose(1)))] * 2,
    (2, f"{generate_prose(2)} {SECRET}", None, None, None),
    (None, generate_prose(3), "en", "web", None),
    (None, None, None, None, None),
    (5, "", "", "", 0),
]


def make_edge_case_df(spark, rows):
    extra_columns = {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    page_columns = {
        "page_id": F.col("doc_id"),
        "url": F.expr("'x://' || source"),
        "html": F.col("text"),
    }
    return (
        frame(spark, DOCUMENTS, rows)
        .coalesce(1)
        .withColumns(extra_columns | page_columns)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_row_and_handles_empty_input(spark, name):
    result, empty_result = (
        OPERATORS[name](make_edge_case_df(spark, rows)) for rows in (ROWS, [])
    )
    result_rows = result.collect()
    assert Counter(row[0] for row in result_rows) == Counter(row[0] for row in ROWS)
    first, second = (row for row in result_rows if row[0] == 1)
    assert first == second
    simulate_executor_loss(spark)
    assert_same_rows(result.collect(), result_rows)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize("name", ["pieces", "leaks", "extraction"])
def test_invalid_utf8_is_treated_as_replacement_character(spark, name):
    def run_operator(hex_bytes):
        text = f"concat('{generate_prose(1, 20)}', string(X'{hex_bytes}'))"
        query = f"SELECT 1 AS doc_id, 1 AS page_id, '' AS url, {text} AS text, {text} AS html"
        return OPERATORS[name](spark.sql(query)).collect()

    # The corrupted text is synthetic.
    assert run_operator("FF") == run_operator("EFBFBD")


@pytest.mark.parametrize("place, count", list(enumerate([4, 4, 6, 6, 6])))
def test_each_stage_handles_edge_case_rows(spark, data_dir, place, count):
    name, stage = corpus_pipeline.STAGES[place]
    docs = make_edge_case_df(spark, ROWS)
    result = stage(spark, docs, data_dir)
    empty_result = stage(spark, make_edge_case_df(spark, []), data_dir)
    rows = result.collect()
    assert len(rows) == count and empty_result.collect() == []
    if name != "sentencepiece":
        assert result.dtypes == empty_result.dtypes == docs.dtypes
        assert {row for row in rows if row.doc_id != 2} <= set(docs.collect())
    if name == "secret_scan":
        assert [row.n_chars - len(row.text) for row in rows if row.doc_id == 2] == [0]


def test_pipeline_applies_every_stage(spark, tmp_path):
    long_text = f"{generate_prose(1, 60_000)} pi is 3.14159265358979323846"
    item = generate_prose(2, 25)
    texts = [
        long_text,
        f"{long_text} more",
        generate_prose(3).upper(),
        f"{generate_prose(4)} {item}",
        f"{generate_prose(5)} {SECRET}",
    ]
    text_with_short_item = f"{generate_prose(7)} Who wrote Ulysses?"
    write(
        tmp_path,
        DOCUMENTS,
        list(enumerate([*texts, generate_prose(6), None, text_with_short_item])),
    )
    write(tmp_path, BENCHMARK, [(0, item), (1, "Who wrote Ulysses?")])
    result = corpus_pipeline.run(spark, str(tmp_path))
    decoded = collect_by_key(pieces.decode(result, pieces.load_model(spark)), "doc_id")
    assert {doc_id: row.text for doc_id, row in decoded.items()} == {
        0: long_text,
        4: f"{generate_prose(5)} password=[SECRET]",
        5: generate_prose(6),
    }


def test_build_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    stage_calls = []
    output_dir = str(tmp_path / "corpus")

    def filter_by_quality_spy(spark, docs, data_dir):
        stage_calls.append("prose")
        return corpus_pipeline.filter_by_quality(spark, docs, data_dir)

    def fail_once(spark, docs, data_dir):
        stage_calls.append("rest")
        return (
            docs.where("raise_error('stopped') IS NULL")
            if len(stage_calls) == 2
            else docs
        )

    def build():
        return sorted(
            corpus_pipeline.build_corpus(spark, str(tmp_path), output_dir).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("prose", filter_by_quality_spy), ("rest", fail_once)],
    )
    write(tmp_path, DOCUMENTS, [(0, generate_prose(0)), (1, "short")])
    write(tmp_path, BENCHMARK, [])
    with pytest.raises(Exception, match="stopped"):
        build()
    assert build() == build() == [(0, "prose", 2, 1), (1, "rest", 1, 1)]
    assert stage_calls == ["prose", "rest", "rest"]

    write(tmp_path, DOCUMENTS, [(2, generate_prose(2)), (3, generate_prose(3))])
    assert build() == [(0, "prose", 2, 2), (1, "rest", 2, 2)]
    assert collect_by_key(
        read_stored_table(spark, f"{output_dir}/rest"), "doc_id"
    ).keys() == {2, 3}
