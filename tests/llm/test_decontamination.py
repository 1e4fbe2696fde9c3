"""Tests that q-gram filtering finds exactly the same matches as a full alignment."""

import random
import re

import numpy as np
import pytest

from funnelfit.llm import decontamination, qgram_search, queries
from funnelfit.llm.decontamination import detect_contamination, drop_contaminated
from funnelfit.llm.qgram_search import (
    NormalisedTexts,
    MatchRule,
    PassageIndex,
    build_normalisation_table,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_by_key


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of text, using the full DP matrix."""
    chars = np.array([ord(char) for char in text])
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (chars != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def brute_force_overlaps(texts, items, rule):
    overlaps = {}
    for item_idx, item in enumerate(normalize_text(item).rstrip() for item in items):
        size = min(len(item), rule.passage_chars)
        starts = [*range(0, len(item) - size, rule.stride), len(item) - size]
        for text_idx, text in enumerate(texts):
            edits = min(
                substring_edit_distance(item[i : i + size], normalize_text(text))
                for i in starts
            )
            is_short = size < rule.least_chars
            if (
                f" {item} " in f" {normalize_text(text)} "
                if is_short
                else edits <= rule.edit_budget(size)
            ):
                overlaps[text_idx, item_idx] = edits
    return overlaps


def search(items, texts, rule):
    table = build_normalisation_table()
    index = PassageIndex(NormalisedTexts(items, table, rule), rule)
    return index.search(NormalisedTexts(texts, table, rule))


def add_typos(text, n_edits, rng):
    """Return the text with random synthetic typos."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "y" + text[pos]]) + text[pos + 1 :]
    return text


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@pytest.mark.parametrize("hits_at_once", [40, 2**20])
@pytest.mark.parametrize(
    "rule",
    [MatchRule(), MatchRule(40, 5, 6, q=4), MatchRule(30, 1, 0, q=5, least_chars=12)],
)
def test_search_matches_full_alignment(rule, hits_at_once, monkeypatch):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(5)
    items = [
        generate_prose(seed, n_words)
        for seed, n_words in enumerate([2, 5, 9, 14, 16, 25])
    ]
    items.append("ab " * 30)
    texts = [
        "",
        "ab " * 26,
        "ab " * 60,
        items[4][:50],
        items[4][50:],
        items[0],
        f"x{items[0]}",
    ]
    for seed in range(70):
        excerpt = add_typos(
            rng.choice(items[1:])[rng.choice([0, 0, 5]) :], rng.randint(0, 13), rng
        )
        texts.append(
            rng.choice(["", generate_prose(100 + seed, 9)])
            + excerpt
            + rng.choice(["", " and on"])
        )
    actual = {}
    for batch in search(items, texts, rule):
        for text, item, edits in zip(batch["text"], batch["item"], batch["edits"]):
            actual[text, item] = min(edits, actual.get((text, item), edits))
    assert actual and actual == brute_force_overlaps(texts, items, rule)


def test_finds_excerpt_with_max_edits_at_any_offset():
    item = "".join(random.Random(7).choices("abcdefghijklmnopqrstuvwxyz", k=120))
    texts = []
    for start in range(len(item) - 79):
        excerpt = list(item[start : start + 80])
        # Inject synthetic typos.
        excerpt[8:72:8] = "0" * 8
        texts.append("".join(excerpt))
    batches = search([item], texts, MatchRule())
    actual = {
        (text, 0): n
        for batch in batches
        for text, n in zip(batch["text"], batch["edits"])
    }
    assert actual == {(i, 0): 8 for i in range(len(texts))}
    assert actual == brute_force_overlaps(texts, [item], MatchRule(stride=1))


def test_rejects_edit_budget_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="every q-gram"):
        MatchRule(max_edits=10)


@pytest.mark.parametrize("index_chars", [150, 2**20])
def test_span_offsets_refer_to_original_text(spark, index_chars):
    item = generate_prose(1, 30)
    other_item = generate_prose(2, 30)
    reformatted = item.upper().replace(" ", " ,\n ")
    texts = [
        f"😀 é  {reformatted} {generate_prose(3)}",
        f"{generate_prose(4, 300_000)} {other_item}",
        generate_prose(5),
        *EDGE_CASE_TEXTS,
    ]
    items = make_benchmark_df(
        spark, [(10, item), (10, item), (None, other_item), (12, None), (13, "on")]
    )
    rows = collect_by_key(
        detect_contamination(
            make_documents_df(spark, texts), items, index_chars=index_chars
        ),
        "doc_id",
    )
    assert [rows[doc_id].contaminated for doc_id in sorted(rows)] == [True] * 2 + [
        False
    ] * (len(texts) - 2)
    ((item_id, start, end, edits, _),) = rows[0].overlaps
    assert (item_id, texts[0][start:end], edits) == (10, reformatted.rstrip("."), 0)
    ((item_id, start, end, edits, _),) = rows[1].overlaps
    assert (item_id, texts[1][start:end], edits) == (None, other_item.rstrip("."), 0)


def test_short_items_match_whole_words_and_drop_threshold_is_configurable(spark):
    chinese = "请问中国历史上第一个统一的王朝是哪个"
    items = ["Who wrote Ulysses?", f"{chinese}？", "Yes", "yes!", "?!"]
    texts = [
        "Quiz: WHO wrote 'Ulysses'",
        f"他说{chinese}呢",
        "Oh, yes.",
        "Eyes who wrote Ulyssess",
    ]
    docs = make_documents_df(spark, texts)
    items = make_benchmark_df(spark, list(enumerate(items)))
    rows = collect_by_key(detect_contamination(docs, items), "doc_id")
    assert [rows[doc_id].overlaps for doc_id in range(4)] == [
        [(0, 6, 24, 0, 17)],
        [(1, 2, 20, 0, 18)],
        [(2, 4, 7, 0, 3), (3, 4, 7, 0, 3)],
        [],
    ]
    assert collect_by_key(drop_contaminated(docs, items), "doc_id").keys() == {3}
    assert collect_by_key(
        drop_contaminated(docs, items, least_chars=10), "doc_id"
    ).keys() == {2, 3}


@pytest.mark.parametrize("scan_bytes, scans", [(2**27, 1), (700, 3)])
def test_index_shards_share_corpus_scans(spark, monkeypatch, scan_bytes, scans):
    monkeypatch.setattr(decontamination, "SCAN_BYTES", scan_bytes)
    rng = random.Random(2)
    rows_read = spark.sparkContext.accumulator(0)
    items = [generate_prose(seed, 14) for seed in range(16)]
    texts = [
        generate_prose(50 + i, 5) + add_typos(item, i, rng)
        for i, item in enumerate(items)
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents_df(spark, texts)
    docs = docs.mapInArrow(count_rows, docs.schema)
    benchmark_df = make_benchmark_df(spark, list(enumerate(items)))
    report = detect_contamination(docs, benchmark_df, index_chars=200)
    assert rows_read.value == scans * len(texts)
    actual = {
        (row.doc_id, o.item_id): o.edits
        for row in report.collect()
        for o in row.overlaps
    }
    assert actual and actual == brute_force_overlaps(texts, items, MatchRule())


def test_alignment_ties_resolve_to_earliest_start_and_end(spark):
    item = "".join(random.Random(7).choices("abcdefghijklmnopqrstuvwxyz", k=80))
    # At either end, substituting the digit for a letter costs the same as deleting the letter.
    docs = make_documents_df(spark, [f"11110{item[1:-1]}01111"])
    report = detect_contamination(docs, make_benchmark_df(spark, [(1, item)]))
    assert report.first().overlaps == [(1, 4, 83, 2, 80)]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = make_documents_df(
        spark,
        [
            (1, generate_prose(1)),
            (1, generate_prose(2)),
            (None, generate_prose(1)),
            (None, generate_prose(3)),
        ],
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, generate_prose(1, 20))])
    )
    assert {(row.doc_id, row.text) for row in clean_df.collect()} == {
        (1, generate_prose(2)),
        (None, generate_prose(3)),
    }
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 4


def test_report_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        normalize_text(item["text"]).rstrip()
        for item in read_table_rows(data_dir, "benchmark")
    ]
    normalized = {
        doc["doc_id"]: normalize_text(doc["text"])
        for doc in read_table_rows(data_dir, "documents")
    }
    expected_ids = {
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in items)
    }
    report = queries.benchmark_overlaps(spark, data_dir).collect()
    assert len(report) == len(normalized)
    assert expected_ids and expected_ids == {
        row.doc_id for row in report if row.contaminated
    }
