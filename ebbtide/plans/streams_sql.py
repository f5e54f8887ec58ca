"""DuckDB reference SQL for the final streaming results, regardless of batching, over views named after the tables."""

from ebbtide.plans.features_sql import elapsed_days_sql
from ebbtide.plans.ingestion_sql import EVENT_COLUMNS
from ebbtide.plans.scoring_sql import SCORED_FEATURES

DISTINCT_EVENT_VERSIONS = f"""
SELECT DISTINCT {EVENT_COLUMNS} FROM event_log WHERE event_id IS NOT NULL
UNION ALL SELECT {EVENT_COLUMNS} FROM event_log WHERE event_id IS NULL
"""

HOURLY_ACTIVITY = """
SELECT date_trunc('hour', event_timestamp) AS hour_start, channel, count(*) AS event_rows,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0) AS revenue
FROM event_log WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

SUBSCRIPTION_ACTIVITY = """
SELECT event_timestamp::DATE AS event_date,
       CASE subscription_tier WHEN 'basic' THEN 1 WHEN 'premium' THEN 2 ELSE 0 END
           AS subscription_tier_encoded,
       count(*) AS event_rows, count(*) - count(a.user_id) AS unmatched_rows,
       count(DISTINCT e.user_id) AS active_users
FROM event_log e LEFT JOIN user_accounts a ON a.user_id = e.user_id
WHERE e.user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2
"""

CURRENT_SCORES = f"""
SELECT user_id, total_events, churn_prediction, churn_probability, risk_tier FROM ({SCORED_FEATURES})
"""

INACTIVITY_SPELLS = f"""
SELECT *, {elapsed_days_sql("quiet_since", "coalesce(returned_at, TIMESTAMP '2025-04-01')")} AS quiet_days
FROM (SELECT user_id, event_timestamp AS quiet_since,
             lead(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS returned_at
      FROM event_log WHERE user_id IS NOT NULL AND event_timestamp < '2025-04-01')
WHERE quiet_days >= 14
"""
