"""Test that compiled quality rules match plain Python counts and filter low-quality documents."""

import re
from collections import Counter

import pytest

from funnelfit.llm import queries
from funnelfit.llm.quality_rules import Rule, evaluate_rules, filter_by_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents_df,
    get_physical_plan,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_by_key

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 200_000), "again " * 100_000]
    rows = collect_by_key(
        evaluate_rules(make_documents_df(spark, texts)).select("doc_id", *COUNTS),
        "doc_id",
    )
    assert [rows[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(brute_force_counts, texts)
    )


def test_report_matches_brute_force_and_labels(spark, data_dir):
    report = collect_by_key(queries.quality_verdicts(spark, data_dir), "doc_id")
    for doc in read_table_rows(data_dir, "documents"):
        row = report[doc["doc_id"]]
        assert row[1:6] == brute_force_counts(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if report[row["doc_id"]].n_words >= 50
    ]
    n_correct = sum(
        report[row["doc_id"]].kept == bool(row["quality"]) for row in labels
    )
    assert n_correct >= 0.99 * len(labels)


def test_low_quality_texts_fail_expected_rules(spark):
    words = generate_prose(2).split()
    failing_texts = {
        "n_words": generate_prose(2, 49),
        "repeat_word_ratio": " ".join(words * 2),
        "mean_word_length": " ".join(word * 3 for word in words),
        "symbol_ratio": "# ".join(words),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 5),
        "letterless_word_ratio": " 12.5 ".join(words),
        "capital_ratio": generate_prose(2).upper(),
        "stutter_ratio": " ".join(f"{word} {word}" for word in words),
        "dup_line_ratio": generate_prose(2) + "\nmenu" * 5,
        "dup_line_char_ratio": "\n".join(
            [generate_prose(2), generate_prose(3), generate_prose(2)]
        ),
        "bullet_line_ratio": "\n".join(
            f"- {generate_prose(seed, 20)}" for seed in range(5)
        ),
        "ellipsis_line_ratio": "\n".join(
            f"{generate_prose(seed, 20)}.. " for seed in range(5)
        ),
    }
    rows = collect_by_key(
        evaluate_rules(
            make_documents_df(spark, [*failing_texts.values(), generate_prose(2, 50)])
        ),
        "doc_id",
    )
    for doc_id, rule in enumerate(failing_texts):
        assert rule in rows[doc_id].failed_rules and not rows[doc_id].kept
    assert rows[len(failing_texts)].kept
    assert (
        rows[list(failing_texts).index("letterless_word_ratio")].n_letterless_words
        == len(words) - 1
    )


def test_thresholds_are_inclusive(spark):
    docs_df = make_documents_df(spark, ["a", "a b", "a b c", "a b c d"])
    filtered_df = filter_by_rules(docs_df, [Rule("n_words", least=2, most=3)])
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def test_rejects_unknown_signals(spark):
    with pytest.raises(ValueError, match="unknown signals: beauty"):
        evaluate_rules(make_documents_df(spark, []), [Rule("beauty")])


def test_filter_splits_text_once_without_udfs_or_shuffle(spark):
    filtered_df = filter_by_rules(make_documents_df(spark, [generate_prose(1)]))
    assert_no_python_udfs(filtered_df)
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("array_remove") == 1
    )
