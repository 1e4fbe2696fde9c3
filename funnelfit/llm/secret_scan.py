"""Find credentials, and tell leaked ones from examples by who else in the corpus has them.

A key from a manual turns up under many owners. A leaked one stays with its owner, in however many
repositories. Only built-in functions are used, and only hashes of the values are ever stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    recode,
    named_struct,
)
from funnelfit.llm.frames import (
    stage_for_join,
    select_keyed_texts,
    pack_rows,
    unpack_with_text,
)
from funnelfit.llm.spans import let, find_matches, replace_spans
from funnelfit.plans.staging import materialize


@dataclass(frozen=True)
class SecretDetector:
    """A Java pattern whose ``group`` is the secret itself, of at least ``least_chars``.

    ``needs`` is text that every match contains, which saves scanning texts without it. A pattern
    ``needs_context`` if ordinary numbers and digests match it too.
    """

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1
    needs: str = ""
    needs_context: bool = False


BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_chars=12,
    ),
    SecretDetector("access", "AKIA[A-Z0-9]{14,}", needs="AKIA"),
    SecretDetector("hex", "[0-9a-f]{16,}", needs_context=True),
)
DETECTORS = (
    *BASE_DETECTORS,
    # The published prefixes of common services' tokens.
    SecretDetector(
        "vendor",
        r"(?=[Agnrsx])(?<!\w)"
        r"(?:gh[pousr]_|github_pat_|glpat-|npm_|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{20,}+",
    ),
    SecretDetector(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+", needs=".eyJ"
    ),
    SecretDetector(
        "bearer", r"Bearer ([\w+/.=-]++)", group=1, least_chars=20, needs="Bearer "
    ),
    SecretDetector(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)@",
        group=1,
        least_chars=8,
        needs="://",
    ),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]++)-----END",
        group=1,
        least_chars=40,
        needs="PRIVATE KEY-----",
    ),
)

# A leak that was mirrored widely looks like an example, so by default examples go too.
MARKERS = {"live": "[SECRET]", "example": "[EXAMPLE]", "placeholder": "[EXAMPLE]"}

# Words that announce a credential, where at most two others follow in the same sentence.
_CREDENTIAL_CONTEXT = (
    r"(?i)(?:(?:\b|_|api)keys?|secret|token|passw(?:or)?d|pwd|credentials?|\bauth|authorization)"
    r"(?:[^\p{L}\p{N}.!?]++\p{L}++){0,2}[^\p{L}\p{N}.!?]*+\z"
)
# What the authors of manuals write in place of a secret.
_PLACEHOLDER = (
    "(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxxxx|12345678|abcdefgh"
)
_LOOKS_RANDOM = (
    "size(array_distinct(split(value, ''))) >= 6 AND value RLIKE '[0-9A-Z]' "
    f"AND value NOT RLIKE {literal(_PLACEHOLDER)}"
)


@dataclass(frozen=True)
class SecretScanConfig:
    """What to look for, and SQL for each document's ``owner`` and ``repository``.

    A value is a widely copied example once ``example_owners`` owners have it, or once it is in
    ``example_repositories`` repositories of more than one owner. Null counts as one owner or
    repository. By default every document is its own repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 50
    detectors: Sequence[SecretDetector] = DETECTORS


def find_secrets(
    docs: DataFrame, scan: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Each row's ``doc_id`` and its ``secrets``, ordered by start and then as the detectors are.

    A secret has its ``kind``, the code points ``start`` to ``end`` of the match and
    ``value_start`` to ``value_end`` of the secret in it, its corpus-wide ``n_owners`` and
    ``n_repositories``, and a ``status``. That is ``bare`` for a number or digest that no document
    uses as a credential, ``example`` if widely copied, ``placeholder`` if it does not look
    random, and else ``live``.

    A null or empty text has none, and a long one is scanned whole. Repeated rows and null ids
    are each reported, but repeats add no owner or repository. Further columns are ignored, and
    an empty table gives no rows.
    """
    found = select_keyed_texts(docs).join(
        _secrets_by_document(docs, scan), "doc_key", "left"
    )
    return found.selectExpr("doc_key.doc_id", "coalesce(secrets, array()) AS secrets")


def redact_secrets(
    docs: DataFrame,
    scan: SecretScanConfig = SecretScanConfig(),
    markers: Mapping[str, str] = MARKERS,
) -> DataFrame:
    """All rows, with each value that ``find_secrets`` reports replaced by its status's marker.

    Values of a status without a marker stay, as bare ones do by default. Other rows do not change.
    """
    value = named_struct(
        start="s.value_start", end="s.value_end", marker=recode("s.status", markers)
    )
    values = f"sort_array(filter(transform(secrets, s -> {value}), s -> s.marker IS NOT NULL))"
    found = pack_rows(docs).join(_secrets_by_document(docs, scan), "doc_key", "left")
    return unpack_with_text(found, replace_spans("row.text", values, "s.marker"))


def _secrets_by_document(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    found = ", ".join(
        _candidate_matches_sql(*ranked) for ranked in enumerate(scan.detectors)
    )
    candidates = select_keyed_texts(
        docs,
        f"string({scan.owner}) AS owner",
        f"string({scan.repository}) AS repository",
    ).selectExpr("doc_key", "owner", "repository", f"inline(concat({found}))")
    candidates = materialize(candidates, "secret-candidates")

    copied = (
        f"n_owners >= {scan.example_owners} "
        f"OR n_owners > 1 AND n_repositories >= {scan.example_repositories}"
    )
    doubts = {
        "bare": "NOT is_credential",
        "example": copied,
        "placeholder": "NOT looks_random",
    }
    status = case_when(doubts, "live")
    secret = "start, rank, kind, end, value_start, value_end, n_owners, n_repositories, status"
    secrets = (
        candidates.join(
            stage_for_join(_count_owners_and_repositories(candidates), "ownership"),
            "value_hash",
        )
        .selectExpr("*", f"{status} AS status")
        .groupBy("doc_key")
        .agg(*aliased_columns(secrets=f"sort_array(collect_set(struct({secret})))"))
    )
    return stage_for_join(secrets, "secrets", "sum(size(secrets))")


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each value, counted in steps that spread a common one.

    A value ``is_credential`` everywhere once one document uses it as such.
    """
    announced = aliased_columns(announced="max(announced)")
    return (
        candidates.groupBy("value_hash", "owner", "repository")
        .agg(*announced)
        .groupBy("value_hash", "owner")
        .agg(*announced, *aliased_columns(owned="count(*)"))
        .groupBy("value_hash")
        .agg(
            *announced,
            *aliased_columns(n_owners="count(*)", n_repositories="sum(owned)"),
        )
        .withColumnRenamed("announced", "is_credential")
    )


def _candidate_matches_sql(rank: int, detector: SecretDetector) -> str:
    """SQL for the array of one detector's matches in ``text``."""
    pattern = literal(detector.pattern)
    candidate = named_struct(
        kind=literal(detector.kind),
        rank=literal(rank),
        start="m.start",
        end="m.end",
        value_start="value_end - length(value)",
        value_end="value_end",
        value_hash="unhex(sha2(value, 256))",
        looks_random=_LOOKS_RANDOM,
        announced=(
            f"m.before RLIKE {literal(_CREDENTIAL_CONTEXT)}"
            if detector.needs_context
            else "true"
        ),
    )
    candidate = let(
        f"IF(length(value) >= {detector.least_chars}, {candidate}, NULL)",
        value=f"regexp_extract(m.found, {pattern}, {detector.group})",
        value_end="m.end + 1 - instr(reverse(m.found), reverse(value))",
    )
    found = find_matches(
        "text", detector.pattern, f"contains(text, {literal(detector.needs)})"
    )
    return f"array_compact(transform({found}, m -> {candidate}))"
