"""DuckDB SQL for loads, merges and streams, run against views named after the input tables."""

from funnelfit.queries.attribution_sql import (
    COMPARE_ATTRIBUTION,
    JOURNEYS,
    MILESTONE_COLUMNS,
    build_journey_ctes,
)
from funnelfit.queries.choice_tables_sql import HEATING_OFFERS

TYPED_FEED = """
SELECT feed_id, session_no, session_time,
    IF(regexp_full_match(number, '[0-9]+'), 'GA' || number, NULL) AS session_id,
    id, channel AS current_session_channel,
    CASE WHEN regexp_full_match(moment, '[0-9]{1,10}') THEN make_timestamp(moment::BIGINT * 1000000)
        WHEN year(parsed) > 0 AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = bare THEN parsed
    END AS session_timestamp,
    kpi_signup, kpi_purchase, landing_page, received_at AS loaded_at,
    CASE WHEN session_id IS NULL THEN 'bad_session' WHEN id IS NULL THEN 'no_user'
        WHEN session_timestamp IS NULL THEN 'bad_time' ELSE 'ok' END AS status
FROM (
    SELECT DISTINCT *, trim(session_no, ' ') AS number, trim(session_time, ' ') AS moment,
        regexp_replace(moment, ' UTC$', '') AS bare,
        try_strptime(bare, '%Y-%m-%d %H:%M:%S') AS parsed
    FROM session_feed
)"""

LOAD_SESSION_FEED = f"""
SELECT feed_id, status, * EXCLUDE (feed_id, status, session_no, session_time) FROM ({TYPED_FEED})"""

READABLE_FEED = f"""
SELECT * EXCLUDE (feed_id, status), feed_id FROM ({LOAD_SESSION_FEED}) WHERE status = 'ok'"""

_NEWEST = """
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY loaded_at DESC, feed_id DESC NULLS LAST) = 1"""

STREAM_SESSION_UPSERT = f"SELECT * FROM ({READABLE_FEED}) {_NEWEST}"

UPSERT_SESSION_LOG = f"""
SELECT * EXCLUDE (feed_id)
FROM (SELECT * FROM web_sessions UNION ALL BY NAME {READABLE_FEED}) {_NEWEST}"""

_NUMBERS = [
    f"{name}_{trip}" for trip in "ab" for name in ("price", "time", "change", "comfort")
]
_NUMBER = r"""IF(regexp_full_match(f[{0}], '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
        AND isfinite(try_cast(f[{0}] AS DOUBLE)), try_cast(f[{0}] AS DOUBLE), NULL) AS {1}"""

TYPED_UPLOADS = f"""
SELECT line_id,
    CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
        WHEN f[1] = 'choiceid' THEN 'header'
        WHEN len(f) != 11 THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[1] || ',' || f[2], '[0-9]{{1,18}},[0-9]{{1,18}}')
        THEN 'bad_key'
        WHEN f[3] NOT IN ('A', 'B') THEN 'bad_choice' END AS problem,
    try_cast(f[1] AS BIGINT) AS choiceid, try_cast(f[2] AS BIGINT) AS id, f[3] AS choice,
    {", ".join(_NUMBER.format(index, name) for index, name in enumerate(_NUMBERS, 4))}
FROM (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS f FROM rail_uploads
)"""

LOAD_RAIL_UPLOADS = f"""
WITH lines AS ({TYPED_UPLOADS}), kept AS (
    SELECT * EXCLUDE (problem) FROM lines WHERE problem IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY choiceid)
)
SELECT line_id, coalesce(problem, IF(kept.choiceid IS NULL, 'repeat', 'ok')) AS status,
    kept.* EXCLUDE (line_id)
FROM lines LEFT JOIN kept USING (line_id)"""

_EARLIEST = """
    SELECT * FROM (
        SELECT id, first_{0}_channel AS channel, {0}_recorded_at AS recorded_at, NULL AS update_id
        FROM user_funnel
        UNION ALL SELECT id, {0}_channel, recorded_at, update_id FROM funnel_updates
    ) WHERE id IS NOT NULL AND channel IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY recorded_at NULLS FIRST, update_id NULLS FIRST) = 1"""

MERGE_FUNNEL_UPDATES = f"""
SELECT id, l.channel AS first_lead_channel, o.channel AS first_opportunity_channel,
    IF(l.channel IS NULL, lead_recorded_at, l.recorded_at) AS lead_recorded_at,
    IF(o.channel IS NULL, opportunity_recorded_at, o.recorded_at) AS opportunity_recorded_at
FROM user_funnel
FULL JOIN ({_EARLIEST.format("lead")}) l USING (id)
FULL JOIN ({_EARLIEST.format("opportunity")}) o USING (id)"""

REFRESH_ATTRIBUTION = f"""
SELECT model, channel, earlier.channel_score AS score_before,
    later.channel_score, later.total_scored
FROM ({COMPARE_ATTRIBUTION}) earlier FULL JOIN (
    {build_journey_ctes(f"({UPSERT_SESSION_LOG})", f"({MERGE_FUNNEL_UPDATES})")} SELECT * FROM report
) later USING (model, channel)"""

STREAM_DAILY_SESSIONS = f"""{JOURNEYS}
SELECT ts::DATE AS session_date, coalesce(channel, '(none)') AS channel, count(*) AS sessions,
    count(*) FILTER (kpi_signup = 1) AS signups, count(*) FILTER (kpi_purchase = 1) AS purchases,
    count(*) FILTER (loaded_at > ts + INTERVAL 24 HOUR) AS late_sessions
FROM visits GROUP BY 1, 2"""

STREAM_LINEAR_ATTRIBUTION = f"""{JOURNEYS}
SELECT channel, count(*) AS users, channel_score, total_scored
FROM report JOIN cells USING (model, channel) WHERE model = 'Linear' GROUP BY ALL"""

STREAM_USER_MILESTONES = (
    f"{JOURNEYS} SELECT id, sessions, {MILESTONE_COLUMNS} FROM users"
)

STREAM_SHARE_MONITOR = f"""
WITH utilities AS (
    SELECT *, -0.0008 * install_cost - 0.002 * operating_cost
        + CASE alt WHEN 'ec' THEN 0.4 WHEN 'er' THEN 0.6 WHEN 'gc' THEN 0.3 WHEN 'gr' THEN -0.2
            ELSE 0 END AS v,
        exp(v - max(v) OVER (PARTITION BY situation_id)) AS weight
    FROM ({HEATING_OFFERS}) WHERE usable
)
SELECT date_trunc('week', surveyed_at)::DATE AS week_start, alt, count(*) AS situations,
    avg(chosen::INT) AS observed_share, avg(probability) AS predicted_share
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY situation_id) AS probability FROM utilities)
GROUP BY 1, 2"""
