"""Shared DataFrame helpers for projecting documents and joining operator results back to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelfit.plans.staging import materialize

TEXT = "coalesce(make_valid_utf8(text), '')"

# The join key includes a text hash to distinguish rows with duplicate or null ids.
DOC_KEY = f"struct(bigint(doc_id) AS doc_id, xxhash64({TEXT}) AS text_hash)"
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

MOST_BROADCAST_ENTRIES = 250_000


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")


def select_keyed_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_key``, a non-null ``text`` and any extra SQL expressions."""
    return docs.selectExpr(f"{DOC_KEY} AS doc_key", f"{TEXT} AS text", *extra_exprs)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_key``, ``text`` and the full input row as a ``row`` struct.

    Nesting the input columns prevents name collisions with intermediate columns.
    """
    return select_keyed_texts(docs, "struct(*) AS row")


def unpack_rows(rows: DataFrame) -> DataFrame:
    """Restore the input columns nested by ``pack_rows``."""
    return rows.select("row.*")


def unpack_with_text(rows: DataFrame, text: str) -> DataFrame:
    """Restore rows nested by ``pack_rows``, replacing their text with the SQL expression ``text``.

    If there is an ``n_chars`` column, it is recomputed for rows whose text changed.
    """
    # Use a generator so the new text is evaluated once, however often it is referenced downstream.
    updated = rows.selectExpr("row", f"explode(array({text})) AS changed")
    row = F.col("row").withField("text", F.col("changed"))
    if length_type := dict(unpack_rows(rows).dtypes).get("n_chars"):
        length_expr = f"IF(changed != row.text, CAST(length(changed) AS {length_type}), row.n_chars)"
        row = row.withField("n_chars", F.expr(length_expr))
    return unpack_rows(updated.select(row.alias("row")))


def stage_for_join(rows: DataFrame, name: str, entries: str = "count(*)") -> DataFrame:
    """Materialise the smaller side of a join and broadcast it if it is within the size limit.

    ``entries`` is a SQL aggregate that counts its fixed-width entries. Larger inputs fall back to
    a shuffle join, where adaptive query execution handles skewed keys.
    """
    rows = materialize(rows, name)
    can_broadcast = (rows.selectExpr(entries).first()[0] or 0) <= MOST_BROADCAST_ENTRIES
    return F.broadcast(rows) if can_broadcast else rows
