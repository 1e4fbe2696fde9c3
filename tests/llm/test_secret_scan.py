"""Test that detected secrets match a plain regex scan and are classified by ownership.

All credentials in this file are synthetic, either handwritten or from a seeded random generator.
"""

import hashlib
import random
import re
import string
from collections import defaultdict

from funnelfit.llm import frames, queries
from funnelfit.llm.secret_scan import SecretScanConfig, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_by_key

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def brute_force_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_base_spans_match_brute_force_for_random_fragments(spark):
    fragments = (
        "token|API_KEY|ſecret|passwd|=|: |'|\"| |😀|\n|AKIA|Q7W8E9R|0a1b2c3d|f|-".split(
            "|"
        )
    )
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    texts.append(
        "é😀 ".join(
            random_string(seed, 20, "0123456789abcdef") for seed in range(20_000)
        )
    )
    rows = collect_by_key(find_secrets(make_documents_df(spark, texts)), "doc_id")
    actual = [
        [(s.kind, s.start, s.end) for s in rows[doc_id].secrets]
        for doc_id in range(len(texts))
    ]
    assert actual == [brute_force_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(BASE_PATTERNS)


def test_report_counts_and_digests_match_base_spans(spark, data_dir):
    report_df = queries.secret_spans(spark, data_dir)
    assert_no_python_udfs(report_df)
    report = collect_by_key(report_df, "doc_id")
    for doc in read_table_rows(data_dir, "documents"):
        spans = brute_force_spans(doc["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert report[doc["doc_id"]][1:6] == (*counts, digest, serialized_spans)


def test_ownership_separates_examples_from_leaks(spark, skewed, monkeypatch):
    monkeypatch.setattr(frames, "MOST_BROADCAST_ENTRIES", -1)
    leaked, copied, forked = (f"token = {random_string(seed, 24)}" for seed in range(3))
    rows = [(i, leaked, "ann") for i in range(60)]
    rows += [(100 + i, copied, owner) for i, owner in enumerate(["ann", "bo", None])]
    rows += [(200 + i, forked, "ann" if i else "bo") for i in range(5)]
    rows += [(300, "password: your_password_here", "ann")]
    config = SecretScanConfig(example_repositories=5)
    secrets_by_doc = dict(
        find_secrets(make_documents_df(spark, rows * 2), config).collect()
    )
    secrets = [
        secret for doc_id in (0, 100, 200, 300) for secret in secrets_by_doc[doc_id]
    ]
    assert [(s.status, s.n_owners, s.n_repositories) for s in secrets] == [
        ("live", 1, 60),
        ("example", 3, 3),
        ("example", 2, 5),
        ("placeholder", 1, 1),
    ]


def test_additional_secret_kinds_are_reported_regardless_of_owner_count(spark):
    texts = {
        "vendor": f"use ghp_{random_string(1, 36)} here",
        "jwt": f"eyJ{random_string(2, 20)}.eyJ{random_string(3, 20)}.{random_string(4, 30)}",
        "bearer": f"Authorization: Bearer {random_string(5, 30)}",
        "url_password": f"db://admin:{random_string(6, 12)}@host.example/x",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{random_string(7, 64)}\n-----END PRIVATE KEY-----",
    }
    rows = collect_by_key(
        find_secrets(make_documents_df(spark, texts.values())), "doc_id"
    )
    assert [[s.kind for s in rows[doc_id].secrets] for doc_id in sorted(rows)] == [
        [kind] for kind in texts
    ]
    multi_owner_df = make_documents_df(
        spark, [(*row, owner) for row in enumerate(texts.values()) for owner in "abc"]
    )
    actual = (
        find_secrets(multi_owner_df)
        .selectExpr("doc_id", "secrets.kind", "secrets.status")
        .collect()
    )
    expected = [
        (doc_id, [kind], ["example"])
        for doc_id, kind in enumerate(texts)
        for _ in "abc"
    ]
    assert sorted(actual) == expected


def test_copied_tokens_and_plain_url_passwords_are_redacted(spark):
    rows = [(1, f"use ghp_{random_string(1, 36)} here", owner) for owner in "abc"]
    rows.append((2, "db://admin:lowercaseonly@host.example/x", "a"))
    redacted = {
        row.text for row in redact_secrets(make_documents_df(spark, rows)).collect()
    }
    assert redacted == {"use [EXAMPLE] here", "db://admin:[EXAMPLE]@host.example/x"}


def test_redaction_replaces_only_secret_values(spark):
    hex_secret = random_string(1, 32, "0123456789abcdef")
    long_template = (
        "😀" * 1500 + " {0} " + generate_prose(1, 900) + " {0}\n" + "é {0} " * 3000
    )
    templates = [
        'token = "{0}" ok',
        "{0}",
        "a {0} b {0}",
        "db://me:{0}@{0}.example",
        long_template,
    ]
    texts = [template.format(hex_secret) for template in templates]
    overlapping = f"password={hex_secret}-X-{hex_secret}!"
    docs_df = make_documents_df(spark, [*texts, overlapping, *EDGE_CASE_TEXTS])
    rows = collect_by_key(redact_secrets(docs_df), "doc_id")
    expected = [template.format("[SECRET]") for template in templates]
    assert [rows[doc_id].text for doc_id in sorted(rows)] == [
        *expected,
        "password=[SECRET]!",
        *EDGE_CASE_TEXTS,
    ]


def test_redaction_marker_depends_on_ownership_status(spark):
    template = "token={} and token={}"
    shared_token = random_string(1, 20)
    owners = ["ann", "bo", "cy"]
    docs_df = make_documents_df(
        spark,
        [
            (1, template.format(shared_token, random_string(owner, 20)), owner)
            for owner in owners
        ],
    )
    default_df = redact_secrets(docs_df)
    live_only_df = redact_secrets(docs_df, markers={"live": "*"})
    assert {row.text for row in default_df.collect()} == {
        template.format("[EXAMPLE]", "[SECRET]")
    }
    assert {row.text for row in live_only_df.collect()} == {
        template.format(shared_token, "*")
    }


def test_numbers_and_digests_are_redacted_only_when_used_as_credentials(spark):
    commit, digest, api_key, auth_token = (
        random_string(seed, 40, "0123456789abcdef") for seed in range(4)
    )
    clean_texts = [
        "pi is 3.14159265358979323846",
        "18446744073709551616",
        f"fixed in commit {commit}",
    ]
    clean_texts += [f"Keep it secret. {digest}", f"a monkey typed {digest}"]
    leak_templates = {
        api_key: ["The API key is {}.", "pasted: {}"],
        auth_token: ["x-auth: {}"],
    }
    leak_cases = [
        (template.format(value), template)
        for value, templates in leak_templates.items()
        for template in templates
    ]
    docs_df = make_documents_df(
        spark, [*clean_texts, *(text for text, _ in leak_cases)]
    )
    redacted = collect_by_key(redact_secrets(docs_df), "doc_id")
    expected = [
        *clean_texts,
        *(template.format("[SECRET]") for _, template in leak_cases),
    ]
    assert [redacted[doc_id].text for doc_id in sorted(redacted)] == expected
    secrets_by_doc = dict(find_secrets(docs_df).collect())
    for doc_id, text in enumerate(clean_texts):
        assert [
            (s.kind, s.start, s.end) for s in secrets_by_doc[doc_id]
        ] == brute_force_spans(text)
        assert [s.status for s in secrets_by_doc[doc_id]] == ["bare"]


def test_ownership_matches_distinct_owner_and_repository_counts(spark):
    rng = random.Random(4)
    tokens = [random_string(seed, 24) for seed in range(60)]
    owners = ["ann", "ann", "bo", None]
    doc_specs = [
        (rng.randrange(4), rng.sample(tokens, 2), rng.choice(owners)) for _ in range(90)
    ]
    repos_by_token = defaultdict(set)
    for repo, pair, owner in doc_specs:
        for token in pair:
            repos_by_token[token].add((owner, repo))
    rows = [
        (10 * i + repo, "token={} token={}".format(*pair), owner)
        for i, (repo, pair, owner) in enumerate(doc_specs)
    ]
    config = SecretScanConfig(repository="doc_id % 10", example_repositories=4)
    secrets_by_doc = dict(
        find_secrets(make_documents_df(spark, rows), config).collect()
    )
    statuses = set()
    for (doc_id, _, _), (_, pair, _) in zip(rows, doc_specs):
        for secret, token in zip(secrets_by_doc[doc_id], pair, strict=True):
            n_owners = len({owner for owner, _ in repos_by_token[token]})
            n_repos = len(repos_by_token[token])
            status = (
                "example" if n_owners >= 3 or n_owners > 1 and n_repos >= 4 else "live"
            )
            assert secret[-3:] == (n_owners, n_repos, status)
            statuses.add((status, n_owners))
    assert statuses == {("live", 1), ("live", 2), ("example", 2), ("example", 3)}
