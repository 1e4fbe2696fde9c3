"""DuckDB SQL for the intermediate tables, using views named after the input tables."""

from funnelfit.queries.attribution_sql import JOURNEYS, MILESTONE_COLUMNS, PIVOT_SCORES
from funnelfit.queries.choice_tables_sql import (
    CHOICE_PANEL,
    HEATING_OFFERS,
    NEGATED_TRIPS,
    TIDY_HEATING,
)
from funnelfit.queries.ingest_sql import READABLE_FEED, TYPED_FEED, TYPED_UPLOADS

_CONVERSIONS = """count(*) FILTER (kpi_signup = 1) AS kpi_signup,
    count(*) FILTER (kpi_purchase = 1) AS kpi_purchase"""

_SESSION_AT_END = """
SELECT id, ts AS session_timestamp, session_id, channel FROM visits
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts {0}, session_id {0}) = 1"""

LOAD_TABLE = "SELECT * FROM web_sessions"

CONCAT_KEY = f"SELECT feed_id, session_no, session_id FROM ({TYPED_FEED})"

TO_TIMESTAMP = f"SELECT feed_id, session_time, session_timestamp FROM ({TYPED_FEED})"

CAST_NUMERIC = f"""
SELECT * EXCLUDE (problem, choiceid, id, choice) FROM ({TYPED_UPLOADS}) WHERE problem IS NULL"""

UNION_ALL = f"""
SELECT * FROM web_sessions UNION ALL BY NAME
SELECT readable.* FROM ({READABLE_FEED}) readable JOIN session_feed USING (feed_id)"""

RENAME_COLUMN = "SELECT * RENAME (current_session_channel AS channel) FROM web_sessions"

DISTINCT_ROWS = (
    "SELECT DISTINCT id, current_session_channel AS channel FROM web_sessions"
)

COUNT_DISTINCT_SESSIONS = """
SELECT id, current_session_channel AS channel, count(DISTINCT session_id) AS sessions
FROM web_sessions GROUP BY ALL"""

PARTITION_TOTAL = f"""{JOURNEYS}
SELECT counts.*, users.sessions AS user_sessions
FROM ({COUNT_DISTINCT_SESSIONS}) counts JOIN users USING (id)"""

FIRST_BY_TIME = JOURNEYS + _SESSION_AT_END.format("ASC")

LAST_BY_TIME = JOURNEYS + _SESSION_AT_END.format("DESC")

MILESTONE_TIME_LOOKUP = f"{JOURNEYS} SELECT id, {MILESTONE_COLUMNS} FROM users"

SUM_BY_GROUP = f"{JOURNEYS} SELECT channel, {_CONVERSIONS} FROM visits GROUP BY channel"

SUM_ALL_COLUMNS = f"{JOURNEYS} SELECT id, {_CONVERSIONS} FROM visits GROUP BY id"

SHARE_OF_TOTAL = f"""
SELECT *, conversions / nullif(sum(conversions) OVER (PARTITION BY kpi), 0) AS share
FROM (UNPIVOT ({SUM_BY_GROUP}) ON kpi_signup, kpi_purchase INTO NAME kpi VALUE conversions)"""

SAFE_RATIO = f"""
SELECT *, kpi_purchase / nullif(kpi_signup, 0) AS purchases_per_signup FROM ({SUM_ALL_COLUMNS})"""

FIRST_NON_NULL = """
SELECT id, any_value(lead_channel ORDER BY recorded_at, update_id) AS lead_channel,
    any_value(opportunity_channel ORDER BY recorded_at, update_id) AS opportunity_channel
FROM funnel_updates WHERE id IS NOT NULL GROUP BY id"""

REPLACE_NON_NULL = """
SELECT id, IF(first_lead_channel IS NULL, NULL, 0.225::DOUBLE) AS lead_weight,
    IF(first_opportunity_channel IS NULL, NULL, 0.225::DOUBLE) AS opportunity_weight
FROM user_funnel"""

RIGHT_JOIN = f"""{JOURNEYS}
SELECT id, channel, nullif(n, 0) AS sessions, m::INT AS milestones, 0.225::DOUBLE * m AS raw_score
FROM cells WHERE model = 'Full Path' AND m > 0"""

CLAMP_AT_ZERO = f"""
SELECT id, channel, sessions - least(sessions, milestones) AS spare_sessions FROM ({RIGHT_JOIN})"""

MAP_COLUMNS = f"SELECT id, coalesce(COLUMNS(* EXCLUDE (id)), 0) FROM ({PIVOT_SCORES})"

UNPIVOT_SCORES = f"""
SELECT * FROM ({PIVOT_SCORES})
UNPIVOT INCLUDE NULLS (score FOR channel IN (COLUMNS(* EXCLUDE (id))))"""

SELECT_COLUMNS = """
SELECT id, choiceid, choice, price_a, price_b, time_a, time_b, change_a, change_b,
    comfort_a, comfort_b
FROM rail_choices"""

RENAME_BY_PATTERN = r"""
SELECT idcase, depvar, COLUMNS('^ic_(.*)') AS 'install_cost_\1',
    COLUMNS('^oc_(.*)') AS 'operating_cost_\1', income, district, surveyed_at
FROM heating_choices"""

RECODE_LABELS = f"SELECT idcase, depvar, expanded_dv FROM ({TIDY_HEATING})"

IN_LIST = """
SELECT idcase, depvar, (depvar IN ('ecc', 'erc', 'gcc', 'hpc')) IS TRUE AS chose_cooling
FROM cooling_choices"""

DERIVE_COLUMNS = f"""
SELECT DISTINCT choiceid AS situation_id, price_b - price_a AS extra_fare,
    time_a - time_b AS minutes_saved, extra_fare / nullif(minutes_saved, 0) AS fare_per_minute
FROM rail_choices WHERE choiceid IN (SELECT situation_id FROM ({CHOICE_PANEL}))"""

NEGATE_ATTRIBUTES = f"SELECT * EXCLUDE (person_id) FROM ({NEGATED_TRIPS})"

COLUMN_MEANS = f"""
SELECT alt, avg(install_cost) AS install_cost, avg(operating_cost) AS operating_cost
FROM ({HEATING_OFFERS}) WHERE usable GROUP BY alt"""
