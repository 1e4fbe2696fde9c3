"""Tests that base PII spans match reference regexes and the classifier adds labeller-backed spans.

All names, addresses and numbers in this file are synthetic.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from funnelfit.llm import personal_data, queries
from funnelfit.llm.personal_data import (
    SpanClassifier,
    find_personal_data,
    redact_personal_data,
    train_span_classifier,
)
from funnelfit.llm.personal_kinds import KINDS, LABELLERS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_by_key


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_valid_card_number(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": ("[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def find_high_confidence_spans(spark, texts):
    rows = collect_by_key(find_personal_data(make_documents_df(spark, texts)), "doc_id")
    return [
        [(s.kind, s.start, s.end) for s in rows[doc_id].spans if s.certain]
        for doc_id in sorted(rows)
    ]


def test_base_spans_match_regexes_on_random_fragments(spark):
    fragments = "4111|1|0|255.|256.|007.|1.2.|+|+4|-| | |(|)|@|a|b.c|_|.|😀|\n|٣".split(
        "|"
    )
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(fragments, k=120)) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    texts += [
        " or ".join(str(rng.getrandbits(rng.randint(35, 68))) for _ in range(200))
    ]
    texts += [
        "a@b.c_d@e.f",
        "4111 1111-1111 1111@x.example",
        "1.2.3.99999999999 00000000001.2.3.4",
    ]
    actual = find_high_confidence_spans(spark, texts)
    assert actual == [brute_force_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(BASE_PATTERNS)


def test_handles_long_repetitive_text_without_overflow_or_slowdown(spark):
    runs = [unit * 200_000 + "@" for unit in ("7", "7 ", "a", "+1", "a.")]
    actual = find_high_confidence_spans(
        spark, [*runs, "x@" + "a." * 200_000, "é a@b.c " * 20_000]
    )
    assert actual[:-1] == [[]] * len(runs) + [[("email", 0, 400_001)]]
    assert actual[-1] == [
        ("email", offset + 2, offset + 7) for offset in range(0, 160_000, 8)
    ]


def test_classifier_redacts_unseen_documents(spark):
    def make_cases(seed):
        rng = random.Random(seed)
        surname, other_name = (
            generate_prose(seed + n, 1).rstrip(".") for n in (0, 500)
        )
        first_name = rng.choice(["Maria", "John", "Pierre"])
        digits = rng.randint(1000, 9999)
        return {
            f"Dear {first_name} {surname}, hello": "Dear [NAME], hello",
            f"we met {first_name} {surname} there": "we met [NAME] there",
            f"ask Mrs. {other_name} {surname} now": "ask Mrs. [NAME] now",
            f"call 212-555-{digits}": "call [LOCAL_PHONE]",
            f"phone +1 (212) 555-{digits} today": "phone [PHONE] today",
            f"ssn 123-45-{digits}": "ssn [SOCIAL_SECURITY]",
            "iban DE89 3704 0044 0532 0130 00": "iban [IBAN]",
            f"lives at {digits} {surname} Street, upstairs": "lives at [ADDRESS], upstairs",
            f"mail {other_name} [at] home [dot] test": "mail [MASKED_EMAIL]",
            f"mail {other_name}@gmail.example": "mail [EMAIL]",
            f"the {other_name} {surname} opened": None,
            f"the {first_name} Museum opened": None,
            f"serial 000-12-{digits}": None,
            "order 900000000000 failed": None,
            generate_prose(seed): None,
        }

    train_texts = [text for seed in range(30) for text in make_cases(seed)]
    classifier = train_span_classifier(make_documents_df(spark, train_texts))
    assert min(classifier.reliabilities.values()) > 0.9
    held_out = {
        text: expected or text
        for seed in range(50, 55)
        for text, expected in make_cases(seed).items()
    }
    redacted = redact_personal_data(
        make_documents_df(spark, [*held_out, None]), classifier
    )
    assert_no_python_udfs(redacted)
    assert [row.text for row in sorted(redacted.collect())] == [
        *held_out.values(),
        None,
    ]


def test_report_hashes_base_spans_and_does_not_flag_plain_prose(spark, data_dir):
    report = collect_by_key(queries.personal_spans(spark, data_dir), "doc_id")
    for doc in read_table_rows(data_dir, "documents"):
        row, spans = report[doc["doc_id"]], brute_force_spans(doc["text"])
        span_strings = ["{}:{}:{}".format(*span) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert set(span_strings) <= set(row.spans.split(","))
        for match in re.finditer(r"\b[0-9]{16}\b", doc["text"]):
            assert f":{match.end()}" in row.spans
        assert row.spans == "" or re.search("[0-9]", doc["text"])


def test_training_and_scoring_match_reference_implementation(spark):
    rng = random.Random(6)
    prefixes = ["Dear", "the", "call", "order", "ssn", "ask Mrs.", "version", "mail"]
    entities = [
        "Maria Quibo",
        "Fogu Museum",
        "Baxo Zudi",
        "212-555-0147",
        "123-45-6780",
        "10.1.2.3",
    ]
    entities += ["000-12-3456", "900000000000", "ana@gmail.example"]
    docs = make_documents_df(
        spark,
        [f"{rng.choice(prefixes)} {rng.choice(entities)} now" for _ in range(400)],
    )
    candidates = docs.selectExpr(
        "doc_id", f"inline({personal_data._candidate_spans_sql(KINDS)})"
    ).collect()
    model = train_span_classifier(docs)

    def posterior(span):
        odds = math.prod(
            (rate / (1 - rate)) ** span[name] for name, rate in accuracy.items()
        )
        return odds / (1 + odds)

    accuracy = dict.fromkeys(LABELLERS, 0.85)
    multi_vote_spans = [
        span for span in candidates if sum(span[name] != 0 for name in LABELLERS) > 1
    ]
    for _ in range(300):
        agreement = {
            name: [
                abs((span[name] < 0) - posterior(span))
                for span in multi_vote_spans
                if span[name]
            ]
            for name in LABELLERS
        }
        accuracy = {
            n: max(0.5, (sum(a) + 3.4) / (len(a) + 4)) for n, a in agreement.items()
        }
    assert model.reliabilities == pytest.approx(accuracy, abs=1e-4)

    weights = {(name, None): weight for name, weight in model.vote_weights.items()}
    weights |= {
        (n, v): w
        for n, by_value in model.category_weights.items()
        for v, w in by_value.items()
    }
    gradients = Counter({key: -0.01 * weight for key, weight in weights.items()})
    accepted = {}
    for span in candidates:
        features = {(n, v): span[n] if v is None else span[n] == v for n, v in weights}
        probability = 1 / (
            1 + math.exp(-sum(weights[key] * x for key, x in features.items()))
        )
        label = posterior(span) if any(span[name] for name in LABELLERS) else 0.05
        gradients.update(
            {key: (label - probability) * x for key, x in features.items()}
        )
        if span.certain or probability > 0.5:
            accepted[span.doc_id, span.kind, span.start] = probability
    assert max(map(abs, gradients.values())) < 0.01
    actual = find_personal_data(docs).selectExpr("doc_id", "inline(spans)").collect()
    assert {span.doc_id for span in actual} == {doc_id for doc_id, _, _ in accepted}
    for span in actual:
        assert span.probability == pytest.approx(
            accepted[span.doc_id, span.kind, span.start]
        )


def test_span_with_probability_exactly_half_is_not_redacted(spark):
    zero_weight_classifier = SpanClassifier(
        KINDS, {}, dict.fromkeys(LABELLERS, 0.0), {}
    )
    docs = make_documents_df(spark, ["Dear Maria Quibo, mail a@b.example"])
    assert (
        redact_personal_data(docs, zero_weight_classifier).first().text
        == "Dear Maria Quibo, mail [EMAIL]"
    )
