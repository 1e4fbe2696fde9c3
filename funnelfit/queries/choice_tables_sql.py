"""DuckDB SQL for the choice table queries, run against views named after the input tables."""

_SYSTEMS = ("gc", "gr", "ec", "er", "hp")
_COOLING = ("ecc", "erc", "gcc", "hpc")


def _union_alternatives_sql(select_template: str, alternatives: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        select_template.replace("ALT", alt) for alt in alternatives
    )


TIDY_HEATING = f"""
SELECT idcase, depvar,
    CASE depvar WHEN 'gc' THEN 'gas central' WHEN 'gr' THEN 'gas room'
        WHEN 'ec' THEN 'electric central' WHEN 'er' THEN 'electric room'
        ELSE 'heat pump' END AS expanded_dv,
    (depvar IN {_SYSTEMS}) IS TRUE AS known_code,
    {", ".join(f"ic_{alt} AS install_cost_{alt}" for alt in _SYSTEMS)},
    {", ".join(f"oc_{alt} AS operating_cost_{alt}" for alt in _SYSTEMS)},
    income, district, surveyed_at
FROM (SELECT DISTINCT * FROM heating_choices)"""

_HEATING_OFFER = """
    SELECT DISTINCT idcase AS situation_id, 'ALT' AS alt, (depvar = 'ALT') IS TRUE AS chosen,
        ic_ALT AS install_cost, oc_ALT AS operating_cost, income, district, surveyed_at
    FROM heating_choices"""

HEATING_OFFERS = f"""
SELECT *, bool_or(chosen) OVER own AND bool_and(
    (isfinite(install_cost) AND isfinite(operating_cost) AND isfinite(income)) IS TRUE
) OVER own AS usable
FROM ({_union_alternatives_sql(_HEATING_OFFER, _SYSTEMS)}) WINDOW own AS (PARTITION BY situation_id)"""

CHOICE_LONG = f"SELECT * EXCLUDE (district, surveyed_at) FROM ({HEATING_OFFERS})"

MASK_ATTRIBUTES = _union_alternatives_sql(
    f"""
SELECT idcase AS situation_id, 'ALT' AS alt, (depvar = 'ALT') IS TRUE AS chosen,
    'ALT' IN {_COOLING} AS cooling, ich_ALT AS ich, och_ALT AS och,
    IF(cooling, icca, 0) AS icca, IF(cooling, occa, 0) AS occa
FROM cooling_choices""",
    (*_COOLING, "ec", "er", "gc"),
)

NEGATED_TRIPS = _union_alternatives_sql(
    """
SELECT DISTINCT choiceid AS situation_id, 'ALT' AS alt, id AS person_id,
    (choice = 'ALT') IS TRUE AS chosen, 0 - price_ALT AS price, 0 - time_ALT AS time,
    0 - change_ALT AS change, 0 - comfort_ALT AS comfort
FROM rail_choices""",
    ("A", "B"),
)

CHOICE_PANEL = f"""
SELECT *, count(*) OVER (PARTITION BY person_id, alt) AS person_situations
FROM (
    SELECT * FROM ({NEGATED_TRIPS}) WHERE person_id IS NOT NULL
    WINDOW own AS (PARTITION BY situation_id)
    QUALIFY bool_or(chosen) OVER own AND bool_and(
        (isfinite(price) AND isfinite(time) AND isfinite(change) AND isfinite(comfort)) IS TRUE
    ) OVER own
)"""

VALIDATE_CHOICE_SETS = """
SELECT situation_id, count(*) AS offers, count(*) FILTER (chosen) AS chosen_rows,
    CASE
        WHEN count(*) FILTER (alt IN ('air', 'car', 'coach', 'rail', 'taxi')) < offers
        THEN 'unknown_alt'
        WHEN count(DISTINCT alt) < offers THEN 'repeated_alt'
        WHEN count(*) FILTER (isfinite(price) AND isfinite(duration) AND isfinite(transfers))
            < offers THEN 'bad_attribute'
        WHEN chosen_rows = 0 THEN 'no_choice'
        WHEN chosen_rows > 1 THEN 'many_choices'
        WHEN offers = 1 THEN 'single_offer'
        ELSE 'ok'
    END AS status,
    count(person_id) = offers AND count(DISTINCT person_id) = 1 AS one_person
FROM (SELECT DISTINCT * FROM trip_offers) GROUP BY situation_id"""

CHECKED_OFFERS = f"""
SELECT DISTINCT trip_offers.*, status
FROM trip_offers JOIN ({VALIDATE_CHOICE_SETS}) USING (situation_id)"""

ALTERNATIVE_MEANS = f"""
WITH valid AS (SELECT * FROM ({CHECKED_OFFERS}) WHERE status = 'ok')
SELECT alt, count(*) AS offered, count(*) FILTER (chosen) AS chosen,
    count(*) FILTER (chosen) / (SELECT count(DISTINCT situation_id) FROM valid) AS observed_share,
    count(*) FILTER (chosen) / count(*) AS take_rate,
    avg(price) AS mean_price, avg(duration) AS mean_duration, avg(transfers) AS mean_transfers,
    avg(price) FILTER (chosen) AS mean_chosen_price
FROM valid GROUP BY alt"""
