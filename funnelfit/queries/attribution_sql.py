"""DuckDB SQL for the attribution queries, run against views named after the input tables."""

_CHANNELS = ("Affiliate", "Direct", "Email", "Organic", "SEM", "SEO", "Social")


def build_journey_ctes(
    log: str = "web_sessions", funnel: str = "user_funnel", recorded: bool = False
) -> str:
    """Build the ``WITH`` clause that computes per-user channel scores and the residual report."""
    first_session_sql = "(SELECT min(ts) FROM visits v WHERE v.id = u.id AND channel = f.first_{}_channel)"
    timestamp_sql = "f.{}_recorded_at" if recorded else first_session_sql
    return f"""
WITH visits AS (
    SELECT DISTINCT id, session_id, current_session_channel AS channel, session_timestamp AS ts,
        kpi_signup, kpi_purchase, landing_page, loaded_at
    FROM {log}
), users AS (
    SELECT u.*, f.first_lead_channel AS lead, f.first_opportunity_channel AS opportunity,
        {timestamp_sql.format("lead")} AS lead_at, {timestamp_sql.format("opportunity")} AS opportunity_at
    FROM (
        SELECT id, count(*) AS sessions, min(ts) AS touch_at, max(ts) AS purchase_at,
            first(channel ORDER BY ts, session_id) AS touch,
            last(channel ORDER BY ts, session_id) AS purchase
        FROM visits GROUP BY id
    ) u LEFT JOIN {funnel} f USING (id)
), reached AS (
    UNPIVOT (SELECT id, touch, lead, opportunity, purchase FROM users)
    ON touch, lead, opportunity, purchase INTO NAME milestone VALUE channel
), models(model, weight, stages) AS (
    VALUES ('Full Path', 0.225::DOUBLE, ['touch', 'lead', 'opportunity', 'purchase']),
        ('Wmod', 0.3, ['touch', 'lead', 'opportunity']), ('Umod', 0.4, ['touch', 'lead'])
), held AS (
    SELECT model, id, channel, count(*) AS m
    FROM reached JOIN models ON list_contains(stages, milestone) GROUP BY ALL
), counted AS (
    SELECT model, id, channel, count(*) AS n
    FROM (
        SELECT id, channel, unnest(['Linear', 'Full Path',
            CASE WHEN ts <= lead_at OR ts <= opportunity_at THEN 'Wmod' END,
            CASE WHEN ts <= lead_at THEN 'Umod' END]) AS model
        FROM visits JOIN users USING (id)
    ) WHERE model IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT *, coalesce(greatest(n - m, 0) / nullif(greatest(total - m, 0), 0), 0) AS score
    FROM (
        SELECT model, id, channel, coalesce(n, 0) AS n, coalesce(m, 0) AS m,
            coalesce(sum(n) OVER (PARTITION BY model, id), 0)::BIGINT AS total
        FROM counted FULL JOIN held USING (model, id, channel)
    ) WHERE channel IS NOT NULL
), report AS (
    SELECT channel, sum(score) AS channel_score,
        channel_score / nullif(sum(channel_score) OVER (PARTITION BY model), 0) AS total_scored,
        model
    FROM cells GROUP BY model, channel HAVING model = 'Linear' OR max(m) > 0
)"""


JOURNEYS = build_journey_ctes()

_WEIGHTED = f"""{JOURNEYS}, weighted AS (
    SELECT model, id, channel,
        CASE WHEN spare > 0 THEN weight * m + (1 - weight * stones) * greatest(n - m, 0) / spare
            ELSE m / nullif(stones, 0) END AS credit
    FROM (
        SELECT *, sum(greatest(n - m, 0)) OVER own AS spare, sum(m) OVER own AS stones
        FROM cells JOIN models USING (model) WHERE total > 0 WINDOW own AS (PARTITION BY model, id)
    ) WHERE credit > 0
)"""


def _pivot_columns_sql(cell: str) -> str:
    predicates = {name.lower(): f"channel = '{name}'" for name in _CHANNELS}
    predicates["other"] = f"channel NOT IN {_CHANNELS}"
    return ", ".join(
        f"{cell.format(predicate)} AS {name}" for name, predicate in predicates.items()
    )


MILESTONE_COLUMNS = """touch AS first_touch_channel, lead AS first_lead_channel,
    opportunity AS first_opportunity_channel, purchase AS first_purchase_channel,
    lead_at AS first_lead_timestamp, opportunity_at AS first_opportunity_timestamp,
    purchase_at AS first_purchase_timestamp"""

COMPARE_ATTRIBUTION = f"{JOURNEYS} SELECT * FROM report"
LINEAR_ATTRIBUTION = f"{COMPARE_ATTRIBUTION} WHERE model = 'Linear'"
FULL_PATH_ATTRIBUTION = f"{COMPARE_ATTRIBUTION} WHERE model = 'Full Path'"
W_SHAPED_ATTRIBUTION = f"{COMPARE_ATTRIBUTION} WHERE model = 'Wmod'"
U_SHAPED_ATTRIBUTION = f"{COMPARE_ATTRIBUTION} WHERE model = 'Umod'"

RECORDED_TIME_ATTRIBUTION = f"""{build_journey_ctes(recorded=True)}
SELECT * FROM report WHERE model IN ('Wmod', 'Umod')"""

JOURNEY_MILESTONES = f"""{JOURNEYS}
SELECT id, session_id, channel AS current_session_channel, ts AS session_timestamp,
    {MILESTONE_COLUMNS}
FROM visits JOIN users USING (id)"""

FILTER_CUTOFF = f"""{JOURNEYS}
SELECT session_id, id, channel AS current_session_channel, ts AS session_timestamp,
    (ts <= lead_at) IS TRUE AS by_lead, (ts <= opportunity_at) IS TRUE AS by_opportunity
FROM visits JOIN users USING (id) WHERE ts <= lead_at OR ts <= opportunity_at"""

USER_CHANNEL_SHARES = f"""{JOURNEYS}
SELECT id, channel, n AS channel_counts, total AS total_counts, score
FROM cells WHERE model = 'Linear'"""

ROLLING_LINEAR_ATTRIBUTION = f"""{JOURNEYS}, ranges AS (
    SELECT report_date, id, channel,
        count(*) / sum(count(*)) OVER (PARTITION BY report_date, id) AS share
    FROM (SELECT DISTINCT ts::DATE AS report_date FROM visits)
    JOIN visits ON ts::DATE BETWEEN report_date - 27 AND report_date
    GROUP BY report_date, id, channel
)
SELECT report_date, channel, count(*) AS users, sum(share) AS channel_score,
    channel_score / sum(channel_score) OVER (PARTITION BY report_date) AS total_scored
FROM ranges WHERE channel IS NOT NULL GROUP BY report_date, channel"""

LANDING_PAGE_ATTRIBUTION = f"""{JOURNEYS}
SELECT channel, IF(landing_page IS NULL, '(none)', split_part(landing_page, '?', 1)) AS page,
    count(*) AS sessions, count(DISTINCT id) AS users, sum(1 / users.sessions) AS page_score,
    page_score / sum(page_score) OVER (PARTITION BY channel) AS share_of_channel
FROM visits JOIN users USING (id) WHERE channel IS NOT NULL GROUP BY channel, page"""

MILESTONE_CREDIT = f"""{JOURNEYS}
SELECT model, id, channel, m::INT AS milestones, weight * m AS raw_score
FROM held JOIN models USING (model)"""

RESIDUAL_SHARES = f"""{JOURNEYS}
SELECT model, id, channel, greatest(n - m, 0) AS channel_counts, total - m AS total_counts, score
FROM cells WHERE model != 'Linear' AND n > 0 AND total > m"""

WEIGHTED_USER_CREDIT = f"{_WEIGHTED} SELECT * FROM weighted"

COMPARE_WEIGHTED_ATTRIBUTION = f"""{_WEIGHTED}, stacked AS (
    SELECT channel, sum(credit) AS channel_score,
        channel_score / sum(channel_score) OVER (PARTITION BY model) AS total_scored, model
    FROM weighted GROUP BY model, channel
    UNION ALL SELECT * FROM report WHERE model = 'Linear'
)
SELECT s.*, s.total_scored - coalesce(r.total_scored, 0) AS shift_from_linear
FROM stacked s LEFT JOIN report r ON r.channel = s.channel AND r.model = 'Linear'"""

MONTHLY_COHORT_ATTRIBUTION = f"""{JOURNEYS}
SELECT purchase_month, channel, sum(score) AS channel_score,
    channel_score / nullif(sum(channel_score) OVER (PARTITION BY purchase_month, model), 0)
        AS total_scored,
    model
FROM cells
JOIN (SELECT id, date_trunc('month', purchase_at)::DATE AS purchase_month FROM users) USING (id)
GROUP BY purchase_month, model, channel HAVING model = 'Linear' OR max(m) > 0"""

ATTRIBUTION_STANDARD_ERRORS = f"""{JOURNEYS}, given AS (
    SELECT model, id, sum(score) AS t FROM cells JOIN report USING (model, channel) GROUP BY ALL
)
SELECT model, channel, count(*) FILTER (score > 0) AS users, total_scored,
    sqrt(sum(pow(coalesce(score, 0) - total_scored * t, 2))) / nullif(sum(t), 0) AS std_error
FROM report JOIN given USING (model) LEFT JOIN cells USING (model, id, channel)
GROUP BY model, channel, total_scored"""

SINGLE_TOUCH_ATTRIBUTION = f"""{JOURNEYS}
SELECT milestone, channel, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY milestone) AS total_scored
FROM reached GROUP BY milestone, channel"""

MILESTONE_FLOWS = f"""{JOURNEYS}
SELECT coalesce(touch, '(none)') AS touch_channel, coalesce(lead, '(none)') AS lead_channel,
    coalesce(opportunity, '(none)') AS opportunity_channel,
    coalesce(purchase, '(none)') AS purchase_channel,
    count(*) AS users, sum(sessions)::BIGINT AS sessions,
    avg(epoch(purchase_at - touch_at)) AS mean_seconds
FROM users GROUP BY 1, 2, 3, 4"""

PIVOT_SCORES = f"""{JOURNEYS}
SELECT id, {_pivot_columns_sql("nullif(count(*) FILTER ({}), 0) / count(*)")} FROM visits GROUP BY id"""

PIVOT_INDICATOR = f"""{JOURNEYS}
SELECT id, {_pivot_columns_sql("0.225::DOUBLE * count(*) FILTER ({})")}
FROM users LEFT JOIN reached USING (id) GROUP BY id"""

MILESTONE_GRID = f"""{JOURNEYS}
SELECT id, channel, 0.225::DOUBLE * coalesce(m, 0) AS raw_score, nullif(n, 0) AS channel_sessions,
    IF(n > 0, total, NULL) AS total_sessions
FROM (SELECT id, unnest((SELECT list(DISTINCT channel) FROM reached)) AS channel FROM users)
LEFT JOIN (SELECT * FROM cells WHERE model = 'Full Path') USING (id, channel)"""

SESSION_LOG_AUDIT = f"""{JOURNEYS}
SELECT 'repeated_rows' AS check_name, count(*) - count(DISTINCT session_id) AS findings
FROM web_sessions
UNION ALL SELECT 'null_channel', count(*) FROM visits WHERE channel IS NULL
UNION ALL SELECT 'unlisted_channel', count(*) FROM visits WHERE channel NOT IN {_CHANNELS}
UNION ALL SELECT 'tied_sessions', count(*)
    FROM (SELECT id FROM visits QUALIFY count(*) OVER (PARTITION BY id, ts) > 1)
UNION ALL SELECT 'users_without_funnel', count(*) FROM users ANTI JOIN user_funnel USING (id)
UNION ALL SELECT 'funnel_without_sessions', count(*) FROM user_funnel ANTI JOIN users USING (id)
UNION ALL SELECT 'lead_unvisited', count(*) FROM users WHERE lead IS NOT NULL AND lead_at IS NULL
UNION ALL SELECT 'opportunity_unvisited', count(*)
    FROM users WHERE opportunity IS NOT NULL AND opportunity_at IS NULL
UNION ALL SELECT 'opportunity_without_lead', count(*)
    FROM users WHERE lead IS NULL AND opportunity IS NOT NULL
UNION ALL SELECT 'opportunity_before_lead', count(*) FROM users WHERE opportunity_at < lead_at"""

TIME_DECAY_ATTRIBUTION = """
WITH sessions AS (SELECT DISTINCT * FROM web_sessions), touches AS (
    SELECT touch.*, purchase.session_id AS purchase_id,
        (epoch_us(purchase.session_timestamp) - epoch_us(touch.session_timestamp)) / 3.6e9 AS age
    FROM sessions touch JOIN sessions purchase USING (id)
    WHERE purchase.kpi_purchase = 1 AND age <= 720
        AND (touch.session_timestamp, touch.session_id)
            <= (purchase.session_timestamp, purchase.session_id)
)
SELECT session_id, id, current_session_channel AS channel, count(*) AS purchases,
    sum(share) AS credit
FROM (
    SELECT *, 0.5 ** (age / 168) / sum(0.5 ** (age / 168)) OVER (PARTITION BY purchase_id) AS share
    FROM touches
) GROUP BY ALL"""
