"""DuckDB SQL for the conversion path queries, using views named after the input tables."""

_GROUPS = "['Affiliate', 'Direct', 'Email', 'Organic', 'SEM', 'SEO', 'Social', 'Other']"

PATHS = """
WITH ordered AS (
    SELECT id, session_id, session_timestamp, current_session_channel AS session_medium,
        landing_page,
        row_number() OVER (PARTITION BY id ORDER BY session_timestamp, session_id) AS session_order,
        IF(kpi_signup = 1, 1, 0) AS kpi_signup, IF(kpi_purchase = 1, 1, 0) AS kpi_purchase
    FROM (SELECT DISTINCT * FROM web_sessions)
    WHERE session_timestamp::DATE BETWEEN DATE '2017-01-01' AND DATE '2017-05-31'
), steps AS (
    SELECT id, kpi, flag, session_order, session_timestamp AS ts,
        coalesce(session_medium, '(none)') AS channel,
        IF(landing_page IS NULL, '(none)', split_part(landing_page, '?', 1)) AS page,
        (1 + sum(flag) OVER (PARTITION BY id, kpi ORDER BY session_order) - flag)::BIGINT AS path_no
    FROM (
        UNPIVOT ordered ON kpi_signup AS signup, kpi_purchase AS purchase INTO NAME kpi VALUE flag
    )
), paths AS (
    SELECT id, kpi, path_no, list(channel ORDER BY session_order) AS channels,
        string_agg(channel, ' > ' ORDER BY session_order) AS channel_sequence, count(*) AS sessions,
        min(ts) AS started_at, max(ts) AS ended_at, max(flag) = 1 AS converted
    FROM steps GROUP BY id, kpi, path_no
), purchase_paths AS (SELECT * FROM paths WHERE kpi = 'purchase')"""

SORT_SESSIONS = (
    f"{PATHS} SELECT * EXCLUDE (landing_page) FROM ordered ORDER BY id, session_order"
)

CONVERSION_PATHS = f"{PATHS} SELECT * EXCLUDE (kpi, channels) FROM purchase_paths"

PATH_CONVERSION_RATES = f"""{PATHS}
SELECT kpi, channel_sequence, count(*) AS paths, count(*) FILTER (converted) AS conversions,
    count(DISTINCT id) AS users, avg(converted::INT) AS conversion_rate
FROM paths GROUP BY kpi, channel_sequence"""

PER_CONVERSION_ATTRIBUTION = f"""{PATHS}
SELECT channel, count(*) FILTER (place = 1) AS first_touch,
    count(*) FILTER (place = sessions) AS last_touch,
    count(DISTINCT (id, path_no)) FILTER (place < sessions) AS assisted,
    sum(1 / sessions) AS linear_credit
FROM (
    SELECT id, path_no, sessions, unnest(channels) AS channel,
        generate_subscripts(channels, 1) AS place
    FROM purchase_paths WHERE converted
) GROUP BY channel"""

CHANNEL_TRANSITIONS = f"""{PATHS}
SELECT from_state, to_state, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS probability
FROM (
    SELECT unnest(['(start)'] || channels) AS from_state,
        unnest(channels || [IF(converted, '(conversion)', '(end)')]) AS to_state
    FROM purchase_paths
) GROUP BY from_state, to_state"""

SHAPLEY_ATTRIBUTION = f"""{PATHS}, touched AS (
    SELECT bit_or(1 << (coalesce(list_position({_GROUPS}, channel), 8) - 1)) AS members,
        max(flag) AS converted
    FROM steps WHERE kpi = 'purchase' GROUP BY id, path_no
), worth AS (
    SELECT coalition, coalesce(avg(converted), 0) AS rate,
        coalesce(sum(converted), 0) AS conversions
    FROM range(256) AS coalitions(coalition) LEFT JOIN touched ON members & coalition = members
    GROUP BY coalition
), gains AS (
    SELECT player, joined.rate - others.rate AS rate,
        joined.conversions - others.conversions AS conversions,
        factorial(bit_count(others.coalition)) * factorial(7 - bit_count(others.coalition))
            AS orders
    FROM range(8) AS players(player)
    JOIN worth others ON others.coalition & (1 << player) = 0
    JOIN worth joined ON joined.coalition = others.coalition | (1 << player)
)
SELECT {_GROUPS}[player + 1] AS channel, sum(orders * rate) / factorial(8) AS shapley_rate,
    sum(orders * conversions) / factorial(8) AS shapley_conversions
FROM gains GROUP BY player"""

TOUCHPOINT_SHAPLEY = f"""{PATHS}
SELECT player.channel, player.page, sum(1 / size) AS shapley_paths,
    sum(converted / size) AS shapley_conversions,
    shapley_conversions / shapley_paths AS conversion_rate
FROM (
    SELECT unnest(players) AS player, len(players) AS size, converted
    FROM (
        SELECT list(DISTINCT struct_pack(channel, page)) AS players, max(flag) AS converted
        FROM steps WHERE kpi = 'purchase' GROUP BY id, path_no
    )
) GROUP BY player"""

FREQUENT_CHANNEL_PATTERNS = f"""{PATHS.replace("WITH", "WITH RECURSIVE", 1)}, matches AS (
    SELECT []::VARCHAR[] AS pattern, channels AS rest, converted FROM purchase_paths
    UNION ALL
    SELECT list_append(pattern, next), rest[list_position(rest, next) + 1:], converted
    FROM (SELECT *, unnest(list_distinct(rest)) AS next FROM matches)
    QUALIFY 100 * count(*) OVER (PARTITION BY pattern, next)
        >= (SELECT greatest(2000, count(*)) FROM purchase_paths)
)
SELECT array_to_string(matches.pattern, ' > ') AS pattern,
    len(matches.pattern)::INT AS pattern_length, count(*) AS paths,
    count(*) FILTER (converted) AS conversions, avg(converted::INT) AS conversion_rate,
    conversion_rate / (SELECT nullif(avg(converted::INT), 0) FROM purchase_paths) AS lift
FROM matches WHERE len(matches.pattern) > 0 GROUP BY matches.pattern"""

# Input queries for the two studies whose model fitting cannot be expressed in SQL.

PURCHASE_OFFERS = f"""{PATHS}
SELECT id || ':' || path_no AS situation_id, session_order AS position, flag = 1 AS chosen,
    page, channel
FROM steps JOIN purchase_paths USING (id, kpi, path_no) WHERE converted AND sessions > 1"""

SURVIVAL_CURVES = f"""{PATHS}, waits AS (
    SELECT IF(list_contains({_GROUPS}, channels[1]), channels[1], 'Other') AS channel, converted,
        (epoch_us(IF(converted, ended_at, TIMESTAMP '2017-06-01')) - epoch_us(started_at))
            // 1000000 AS wait_seconds
    FROM purchase_paths
)
SELECT *,
    product(1 - purchases / at_risk) OVER (PARTITION BY channel ORDER BY wait_seconds) AS survival
FROM (
    SELECT channel, wait_seconds,
        (sum(count(*)) OVER (PARTITION BY channel ORDER BY wait_seconds DESC))::BIGINT AS at_risk,
        count(*) FILTER (converted) AS purchases, count(*) FILTER (NOT converted) AS censored
    FROM waits GROUP BY channel, wait_seconds
)"""

_MONTH = 30 * 86_400

TIME_TO_PURCHASE_SUMMARY = f"""
WITH curves AS (
    SELECT *, IF(purchases = at_risk, 0, purchases / at_risk / (at_risk - purchases)) AS spread,
        survival * (
            least(lead(wait_seconds, 1, {_MONTH}) OVER rising, {_MONTH})
            - least(wait_seconds, {_MONTH})
        ) AS area
    FROM ({SURVIVAL_CURVES})
    WINDOW rising AS (PARTITION BY channel ORDER BY wait_seconds)
), banded AS (
    SELECT *, sum(area) OVER (PARTITION BY channel ORDER BY wait_seconds DESC) AS area_left,
        CASE WHEN survival IN (0, 1) THEN 1 ELSE exp(
            1.959963984540054 * sqrt(sum(spread) OVER (PARTITION BY channel ORDER BY wait_seconds))
            / -ln(survival)
        ) END AS width,
        wait_seconds <= {_MONTH} AS early
    FROM curves
)
SELECT channel, max(at_risk) AS paths, sum(purchases)::BIGINT AS purchases,
    1 - coalesce(min(survival) FILTER (early), 1) AS converted_share,
    1 - coalesce(arg_max(pow(survival, 1 / width), wait_seconds) FILTER (early), 1) AS share_low,
    1 - coalesce(arg_max(pow(survival, width), wait_seconds) FILTER (early), 1) AS share_high,
    min(wait_seconds) FILTER (survival <= 0.5000000001) AS median_wait,
    min(wait_seconds) FILTER (pow(survival, width) <= 0.5000000001) AS median_low,
    min(wait_seconds) FILTER (pow(survival, 1 / width) <= 0.5000000001) AS median_high,
    least(min(wait_seconds), {_MONTH}) + sum(area) AS mean_wait,
    sqrt(sum(area_left * area_left * spread)) AS mean_std_error
FROM banded GROUP BY channel"""
