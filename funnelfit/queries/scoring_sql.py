"""DuckDB SQL for scoring with predefined models, using views named after the input tables."""

from funnelfit.queries.choice_tables_sql import CHECKED_OFFERS, MASK_ATTRIBUTES

SCORE_OFFERS = f"""
WITH utilities AS (
    SELECT situation_id, alt, -0.04 * price - 0.012 * duration - 0.5 * transfers
        + CASE alt WHEN 'air' THEN 0 WHEN 'car' THEN -1 WHEN 'coach' THEN -1.25
            WHEN 'rail' THEN -0.5 WHEN 'taxi' THEN -0.75 END AS v,
        max(v) OVER (PARTITION BY situation_id) AS top
    FROM ({CHECKED_OFFERS}) WHERE status NOT IN ('unknown_alt', 'repeated_alt', 'bad_attribute')
)
SELECT situation_id, alt, IF(exp(v - log_sum) < 1e-12, 0, exp(v - log_sum)) AS probability, log_sum
FROM (
    SELECT *, top + ln(sum(exp(v - top)) OVER (PARTITION BY situation_id)) AS log_sum FROM utilities
)"""

NESTED_CHOICE_PROBABILITIES = f"""
WITH utilities AS (
    SELECT situation_id, alt, IF(cooling, 'cooling', 'noncool') AS nest,
        IF(cooling, 0.55, 0.75)::DOUBLE AS d,
        -0.0005 * ich - 0.003 * och + IF(cooling, 2.5 - 0.0005 * icca - 0.0015 * occa, 0) AS v,
        max(v) OVER (PARTITION BY situation_id, cooling) AS top
    FROM ({MASK_ATTRIBUTES})
    QUALIFY bool_and(
        (isfinite(ich) AND isfinite(och) AND isfinite(icca) AND isfinite(occa)) IS TRUE
    ) OVER (PARTITION BY situation_id)
), nests AS (
    SELECT situation_id, nest, sum(exp((v - top) / d)) AS total, top + d * ln(total) AS worth
    FROM utilities GROUP BY situation_id, nest, top, d
), shares AS (
    SELECT u.situation_id, alt, u.nest, exp((v - top) / d) / own.total AS inside,
        1 / (1 + exp(least(rival.worth - own.worth, 700))) AS outside
    FROM utilities u JOIN nests own USING (situation_id, nest)
    JOIN nests rival ON rival.situation_id = u.situation_id AND rival.nest != u.nest
)
SELECT situation_id, alt, nest, IF(outside < 1e-12, 0, outside) AS nest_probability,
    IF(inside < 1e-12, 0, inside) AS within_probability,
    IF(inside * outside < 1e-12, 0, inside * outside) AS probability
FROM shares"""
