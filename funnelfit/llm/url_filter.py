"""Allow or block pages by URL, applying explicit rules first and then a blocklist of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelfit.functions.sql import column_map, literal, named_struct
from funnelfit.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade, hashed_key
from funnelfit.llm.frames import stage_for_join
from funnelfit.llm.spans import let
from funnelfit.llm.urls import DOMAIN, HOST, PATH
from funnelfit.plans.staging import materialize


@dataclass(frozen=True)
class UrlRule:
    """A rule to ``allow`` or ``block`` a host and its subdomains under the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("a rule's verdict is allow or block")

    @property
    def outcome(self) -> str:
        """SQL for the rule's name and verdict if the URL matches, or null otherwise."""
        is_match = (
            f"endswith(concat('.', host), {literal('.' + self.host)}) "
            f"AND startswith(path, {literal(self.path)})"
        )
        outcome = named_struct(
            rule=literal(self.host + self.path), verdict=literal(self.verdict)
        )
        return f"IF({is_match}, {outcome}, NULL)"


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` flag.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a page is blocked when the blocklist's ``entry`` column contains its domain, a parent domain, or
    its domain and path. A Bloom filter cascade over all page keys gives exact membership without
    shuffling the pages. If the blocklist is too large for ``max_cascade_bytes``, the lookup falls
    back to a join with the same result.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are not
    truncated. Null and empty entries are ignored. Duplicate rows and null ids are preserved, extra
    columns are ignored, and empty input returns no rows.
    """
    urls = pages.selectExpr(
        "bigint(page_id) AS page_id", f"{HOST} AS host", f"{PATH} AS path"
    )
    domain = "lower(substring_index(entry, '/', 1))"
    path = "regexp_extract(entry, '(?s)/.*', 0)"
    blocked_keys = blocklist.where("entry != ''").selectExpr(
        f"inline(array({hashed_key(f'concat({domain}, {path})')}))",
        f"IF({path} = '', size(split(entry, '[.]')), 1) AS labels",
    )
    blocked_keys = materialize(blocked_keys, "block-list")
    keys_sql = _keys(most_labels=blocked_keys.selectExpr("max(labels)").first()[0] or 1)
    blocked_keys = blocked_keys.drop("labels")
    page_keys = urls.selectExpr("host", "path", f"inline({keys_sql})")
    if cascade := build_cascade(
        blocked_keys, page_keys.select(blocked_keys.columns), max_cascade_bytes
    ):
        urls = cascade.mark_listed(urls.withColumns(column_map(keys=keys_sql)))
    else:
        matched = (
            page_keys.join(blocked_keys, blocked_keys.columns, "semi")
            .select("host", "path")
            .distinct()
        )
        size_sql = "sum(1 + length(host || path) DIV 32)"
        matched = stage_for_join(
            matched.withColumn("listed", F.lit(True)), "listed-urls", size_sql
        )
        urls = urls.join(matched, ["host", "path"], "left").fillna({"listed": False})

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fallback = named_struct(rule="string(NULL)", verdict="IF(listed, 'block', 'allow')")
    outcome = (
        f"coalesce({', '.join([*(rule.outcome for rule in sorted_rules), fallback])})"
    )
    classified = urls.withColumns(column_map(outcome=outcome))
    return classified.select(
        "page_id", "host", "path", "outcome.rule", "outcome.verdict", "listed"
    )


def _keys(most_labels: int) -> str:
    """Build SQL for a page's hashed blocklist lookup keys.

    The keys are its domain plus path, and every domain suffix of up to ``most_labels`` labels.
    """
    lengths = f"sequence(1, least(size(labels), {most_labels}))"
    suffixes = f"transform({lengths}, n -> array_join(slice(labels, -n, n), '.'))"
    domains = let(suffixes, labels=f"split({DOMAIN}, '[.]')")
    entries = f"array_append({domains}, concat({DOMAIN}, path))"
    return f"transform({entries}, entry -> {hashed_key('entry')})"
