"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_NEIGHBOURS = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS doc_terms FROM counts GROUP BY ALL
), corpus AS (
    SELECT count(*) AS n_docs, sum(doc_terms) AS n_terms FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT AS weight
    FROM (SELECT term, count(*) AS df FROM counts GROUP BY ALL), corpus
), dampings AS (
    SELECT doc_id, (12 * (75 + 25 * doc_terms * n_docs // n_terms))::BIGINT AS damping
    FROM lengths, corpus
), scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + damping))) AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weights USING (term) JOIN counts USING (term) JOIN dampings USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
