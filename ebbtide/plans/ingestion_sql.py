"""DuckDB reference SQL for the ingestion queries, run against views named after the tables."""

EVENT_VALUES = "event_id, user_id, event_type, page, device, channel, session_duration_s, pages_viewed, revenue"
EVENT_COLUMNS = f"{EVENT_VALUES}, event_timestamp"

_BLANK = r"[[:space:]\pZ\x85]*"
_ISO_TIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)\d*"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?$"
)


def _json_integer_sql(field: str) -> str:
    return f"if(json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> '{field}' AS INT), NULL)"


PARSED_LINES = f"""
WITH documents AS (
    SELECT *, regexp_full_match(line, '{_BLANK}') AS is_blank,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^[[:space:]]*[{{]') THEN line END AS doc
    FROM event_lines
), fields AS (
    SELECT *, doc ->> 'event_id' AS event_id, doc ->> 'user_id' AS user_id,
           doc ->> 'event_type' AS event_type, doc ->> 'page' AS page,
           doc ->> 'device' AS device, doc ->> 'channel' AS channel,
           {_json_integer_sql("session_duration_s")} AS session_duration_s,
           {_json_integer_sql("pages_viewed")} AS pages_viewed,
           if(json_type(doc, '$.revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> 'revenue' AS DOUBLE), NULL) AS revenue,
           regexp_extract(doc ->> 'timestamp', '{_ISO_TIME}', ['day', 'clock', 'sign', 'hh', 'mm']) AS iso
    FROM documents
), timed AS (
    SELECT *, try_cast(iso.day || ' ' || iso.clock AS TIMESTAMP) - to_minutes(
               if(iso.sign = '-', -1, 1)
               * (60 * coalesce(try_cast(iso.hh AS INT), 0) + coalesce(try_cast(iso.mm AS INT), 0))
           ) AS event_timestamp
    FROM fields
)
SELECT *, event_timestamp::DATE AS event_date FROM timed
"""

DELIVERED_EVENTS = f"SELECT * FROM ({PARSED_LINES}) WHERE NOT is_blank"

ALL_EVENTS = f"SELECT {EVENT_COLUMNS} FROM event_log UNION ALL SELECT {EVENT_COLUMNS} FROM ({DELIVERED_EVENTS})"

INGESTED_EVENTS = f"""
SELECT {EVENT_COLUMNS}, event_date, hour(event_timestamp)::INT AS hour,
       (dayofweek(event_timestamp) + 1)::INT AS day_of_week
FROM ({DELIVERED_EVENTS})
"""

DELIVERY_AUDIT = f"""
SELECT drop_date, count(*) AS line_count,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT is_blank) AS ingested_rows,
       count(*) FILTER (NOT is_blank AND doc IS NULL) AS broken_lines,
       count(*) FILTER (NOT is_blank AND event_id IS NULL) AS null_event_id,
       count(*) FILTER (NOT is_blank AND user_id IS NULL) AS null_user_id,
       count(*) FILTER (NOT is_blank AND event_timestamp IS NULL) AS null_timestamp,
       count(*) FILTER (event_date < drop_date) AS late_rows,
       count(*) FILTER (event_date > drop_date) AS early_rows
FROM ({PARSED_LINES}) GROUP BY drop_date
"""

MISSING_KEYS = """
SELECT count(*) AS event_rows, count(*) - count(event_id) AS null_event_id,
       count(*) - count(user_id) AS null_user_id
FROM event_log
"""

REJECTED_LINES = f"""
SELECT line_id, drop_date,
       CASE WHEN doc IS NULL THEN 'not_json'
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN user_id IS NULL THEN 'no_user_id'
            WHEN (doc ->> 'timestamp') IS NOT NULL AND event_timestamp IS NULL THEN 'bad_timestamp'
            WHEN (doc ->> 'session_duration_s') IS NOT NULL AND session_duration_s IS NULL
              OR (doc ->> 'pages_viewed') IS NOT NULL AND pages_viewed IS NULL
              OR (doc ->> 'revenue') IS NOT NULL AND revenue IS NULL THEN 'bad_number' END AS reason,
       line
FROM ({DELIVERED_EVENTS}) WHERE reason IS NOT NULL
"""

ROWS_PER_DATE_AFTER_APPEND = f"""
SELECT event_date, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS added_rows,
       count(DISTINCT user_id) AS users
FROM (SELECT event_timestamp::DATE AS event_date, user_id, true AS is_stored FROM event_log
      UNION ALL SELECT event_date, user_id, false FROM ({DELIVERED_EVENTS}))
GROUP BY event_date
"""

MERGED_EVENTS = f"""
WITH delivered AS (
    SELECT {EVENT_COLUMNS}, drop_date FROM ({DELIVERED_EVENTS}) WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY drop_date DESC, line_id DESC) = 1
), history AS (
    SELECT {EVENT_COLUMNS}, drop_date FROM event_log WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY drop_date DESC, event_timestamp DESC, session_duration_s DESC, pages_viewed DESC,
                 revenue DESC, user_id DESC, event_type DESC, page DESC, device DESC, channel DESC) = 1
)
SELECT *, if(event_id IN (SELECT event_id FROM history), 'replaced', 'inserted') AS action FROM delivered
UNION ALL SELECT *, 'kept' FROM history ANTI JOIN delivered USING (event_id)
"""

HOURLY_INVENTORY = """
SELECT event_timestamp::DATE AS event_date, hour(event_timestamp)::INT AS hour, count(*) AS event_rows,
       count(DISTINCT user_id) AS users, min(event_timestamp) AS first_event,
       max(event_timestamp) AS last_event
FROM event_log GROUP BY ALL
"""

REPEATED_EVENTS = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT ({EVENT_COLUMNS})) AS versions,
       min(drop_date) AS first_drop, max(drop_date) AS last_drop
FROM event_log WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

EXPORTED_EVENTS = f"""
SELECT coalesce(event_timestamp::DATE, drop_date) AS folder_date, {EVENT_VALUES},
       replace(strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp
FROM (SELECT * REPLACE (if(isfinite(revenue), revenue, NULL) AS revenue) FROM event_log)
"""

_CSV_FIELD = ',("(?:[^"]|"")*"?|[^,]*)'
_QUOTED_FIELD = '^"((?:[^"]|"")*)"?$'

_ACCOUNT_RECORDS = f"""
SELECT line_id, fields[1] AS user_id, fields[2] AS signup_date, fields[3] AS subscription_tier,
       fields[4] AS country, CASE fields[5] WHEN '0' THEN 0 WHEN '1' THEN 1 END AS churned
FROM (
    SELECT line_id,
           [nullif(if(raw[1] = '"', replace(regexp_extract(raw, '{_QUOTED_FIELD}', 1), '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(',' || line, '{_CSV_FIELD}', 1)] AS fields
    FROM account_lines
    WHERE NOT regexp_full_match(line, '{_BLANK}')
      AND line <> 'user_id,signup_date,subscription_tier,country,churned'
)
"""

LOADED_ACCOUNTS = f"SELECT * EXCLUDE (line_id) FROM ({_ACCOUNT_RECORDS})"

EXPORTED_ACCOUNTS = """
SELECT nullif(user_id, '') AS user_id, nullif(signup_date, '') AS signup_date,
       nullif(subscription_tier, '') AS subscription_tier, nullif(country, '') AS country, churned
FROM user_accounts
"""

MERGED_ACCOUNTS = f"""
WITH exported AS (
    SELECT * EXCLUDE (line_id) FROM ({_ACCOUNT_RECORDS}) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1
)
SELECT e.*, CASE WHEN a.user_id IS NULL THEN 'inserted'
                 WHEN e.signup_date IS DISTINCT FROM a.signup_date
                   OR e.subscription_tier IS DISTINCT FROM a.subscription_tier
                   OR e.country IS DISTINCT FROM a.country
                   OR e.churned IS DISTINCT FROM a.churned THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM exported e LEFT JOIN user_accounts a ON a.user_id = e.user_id
UNION ALL BY NAME SELECT *, 'kept' AS action FROM user_accounts ANTI JOIN exported USING (user_id)
"""

ACCOUNT_COVERAGE = """
WITH everyone AS (
    SELECT e.event_rows, a.churned,
           CASE WHEN e.user_id IS NULL THEN 'no_events' WHEN a.user_id IS NULL THEN 'no_account'
                WHEN a.churned IS NULL THEN 'unlabelled' ELSE 'labelled' END AS status
    FROM (SELECT user_id, count(*) AS event_rows FROM event_log WHERE user_id IS NOT NULL GROUP BY 1) e
    FULL JOIN user_accounts a ON a.user_id = e.user_id
)
SELECT listed.status, count(everyone.status) AS users, coalesce(sum(event_rows), 0)::BIGINT AS event_rows,
       count(*) FILTER (churned = 1) AS churners
FROM (VALUES ('labelled'), ('unlabelled'), ('no_account'), ('no_events')) listed(status)
LEFT JOIN everyone ON everyone.status = listed.status GROUP BY 1
"""
