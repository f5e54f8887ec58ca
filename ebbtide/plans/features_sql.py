"""DuckDB reference SQL for the feature queries, run against views named after the tables."""

from ebbtide.defaults import CHANNELS, EVENT_TYPES
from ebbtide.plans.ingestion_sql import ALL_EVENTS

_ENGAGEMENT_FEATURES = [
    "total_events",
    "unique_pages",
    "unique_devices",
    "total_revenue",
    "avg_session_duration",
    "max_session_duration",
    "avg_pages_per_session",
    "days_active",
]
_TIME_FEATURES = ["avg_hour", "std_hour", "tenure_days", "recency_days"]
_BEHAVIOUR_FEATURES = [
    *_ENGAGEMENT_FEATURES,
    *(f"count_{name}" for name in EVENT_TYPES),
    *(f"ratio_{name}" for name in EVENT_TYPES),
    "purchase_rate",
    *(f"channel_{name}" for name in CHANNELS),
    *_TIME_FEATURES,
]
MODEL_INPUTS = [*_BEHAVIOUR_FEATURES, "subscription_tier_encoded"]


def elapsed_days_sql(start: str, end: str) -> str:
    elapsed_us = f"(epoch_us({end}) - epoch_us({start}))"
    us_per_day = 86_400_000_000
    return f"({elapsed_us} // {us_per_day} - ({elapsed_us} % {us_per_day} < 0)::INT)"


def behaviour_features_sql(events_query: str, as_of: str, keys: str = "user_id") -> str:
    """Return SQL for the behaviour features of ``events_query``, as of the timestamp expression ``as_of``."""

    def count(field: str, value: str) -> str:
        return f"count(event_id) FILTER ({field} = '{value}')"

    def ratio(event_type: str) -> str:
        typed_event_count = "count(event_id) FILTER (event_type IS NOT NULL)"
        return f"coalesce({count('event_type', event_type)} / nullif({typed_event_count}, 0), 0)"

    return f"""
    SELECT {keys}, count(event_id) AS total_events, count(DISTINCT page) AS unique_pages,
           count(DISTINCT device) AS unique_devices,
           coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0) AS total_revenue,
           coalesce(avg(session_duration_s), 0) AS avg_session_duration,
           coalesce(max(session_duration_s), 0) AS max_session_duration,
           coalesce(avg(pages_viewed), 0) AS avg_pages_per_session,
           count(DISTINCT event_timestamp::DATE) AS days_active,
           {", ".join(f"{count('event_type', name)} AS count_{name}" for name in EVENT_TYPES)},
           {", ".join(f"{ratio(name)} AS ratio_{name}" for name in EVENT_TYPES)},
           {ratio("purchase")} AS purchase_rate,
           {", ".join(f"{count('channel', name)} AS channel_{name}" for name in CHANNELS)},
           coalesce(avg(hour(event_timestamp)), 0) AS avg_hour,
           coalesce(stddev_samp(hour(event_timestamp)), 0) AS std_hour,
           coalesce({elapsed_days_sql("min(event_timestamp)", "max(event_timestamp)")}, 0) AS tenure_days,
           coalesce({elapsed_days_sql("max(event_timestamp)", as_of)}, 0) AS recency_days
    FROM ({events_query}) WHERE user_id IS NOT NULL GROUP BY {keys}
    """


def user_features_sql(events_query: str, as_of_date: str) -> str:
    """Return SQL that builds the feature table from ``events_query``."""
    return f"""
    SELECT b.*, a.subscription_tier, coalesce(a.churned, 0) AS churned,
           CASE a.subscription_tier WHEN 'basic' THEN 1 WHEN 'premium' THEN 2 ELSE 0 END
               AS subscription_tier_encoded
    FROM ({behaviour_features_sql(events_query, f"TIMESTAMP '{as_of_date}'")}) b
    LEFT JOIN user_accounts a ON a.user_id = b.user_id
    """


def unpivot_sql(
    features_query: str, id_cols: str, feature_cols: list[str] = MODEL_INPUTS
) -> str:
    """Return SQL that unpivots ``feature_cols`` of ``features_query`` to long format, keeping ``id_cols``."""
    values = ", ".join(f"{name}::DOUBLE" for name in feature_cols)
    return f"SELECT {id_cols}, unnest({feature_cols}) AS feature, unnest([{values}]) AS value FROM ({features_query})"


def _events_between_sql(start: str, end: str) -> str:
    return f"FROM event_log WHERE event_timestamp >= '{start}' AND event_timestamp < '{end}'"


USER_FEATURES = user_features_sql("FROM event_log", "2025-04-01")

TRAILING_FEATURES = user_features_sql(
    _events_between_sql("2025-03-02", "2025-04-01"), "2025-04-01"
)

REFRESHED_FEATURES = user_features_sql(ALL_EVENTS, "2025-05-01")

DISCOVERED_FEATURES = f"""
WITH categorized AS (
    SELECT user_id, event_id, unnest(['count_', 'channel_']) AS prefix, unnest([event_type, channel]) AS name
    FROM event_log WHERE user_id IS NOT NULL
), counted AS (
    SELECT user_id, prefix, name, count(event_id) AS events FROM categorized WHERE name IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT user_id, unnest((SELECT list(DISTINCT {{'prefix': prefix, 'name': name}}) FROM counted),
                           recursive := true)
    FROM (SELECT DISTINCT user_id FROM categorized)
), cells AS (
    SELECT user_id, prefix, name, coalesce(events, 0) AS events
    FROM wanted LEFT JOIN counted USING (user_id, prefix, name)
)
{unpivot_sql(USER_FEATURES, "user_id", [*_ENGAGEMENT_FEATURES, "purchase_rate", *_TIME_FEATURES, "subscription_tier_encoded"])}
UNION ALL SELECT user_id, prefix || name, events FROM cells
UNION ALL SELECT user_id, 'ratio_' || name,
                 coalesce(events / nullif(sum(events) OVER (PARTITION BY user_id), 0), 0)
          FROM cells WHERE prefix = 'count_'
"""

_POINT_IN_TIME_EVENTS = """
FROM (SELECT *, DATE '2025-02-10' + 7 * unnest(range(8))::INT AS cutoff FROM event_log)
WHERE event_timestamp < cutoff AND drop_date < cutoff
"""

WEEKLY_SNAPSHOTS = behaviour_features_sql(
    _POINT_IN_TIME_EVENTS, "cutoff::TIMESTAMP", "cutoff, user_id"
)

FEATURE_MATRIX = f"""
SELECT user_id, churned AS label, [{", ".join(f"{name}::DOUBLE" for name in MODEL_INPUTS)}] AS features
FROM ({USER_FEATURES})
"""

FEATURE_SUMMARY = f"""
SELECT feature, count(*) AS users, count(*) FILTER (abs(value) <= 1e-9) AS zero_users,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_pop(value) AS std_value
FROM ({unpivot_sql(USER_FEATURES, "user_id")}) GROUP BY feature
"""


def roc_auc_sql(query: str, keys: str, score: str) -> str:
    """Return SQL for the class counts and ``roc_auc`` per group of ``query``, using the rank-sum formula."""
    return f"""
    SELECT {keys}, count(score) FILTER (churned = 1) AS positives,
           count(score) FILTER (churned = 0) AS negatives,
           (sum(midrank) FILTER (churned = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT {keys}, churned, {score} AS score,
                 rank() OVER (PARTITION BY {keys} ORDER BY {score})
                     + (count(*) OVER (PARTITION BY {keys}, {score}) - 1) / 2 AS midrank
          FROM ({query}))
    GROUP BY {keys}
    """


FEATURE_AUC = f"""
SELECT feature, positives, negatives, roc_auc AS auc
FROM ({roc_auc_sql(unpivot_sql(USER_FEATURES, "churned"), "feature", "round(value, 6)")})
"""


def _period_values_sql(start: str, end: str, is_base: bool) -> str:
    features_query = behaviour_features_sql(
        _events_between_sql(start, end), f"TIMESTAMP '{end}'"
    )
    return unpivot_sql(features_query, f"{is_base} AS is_base", _BEHAVIOUR_FEATURES)


FEATURE_DRIFT = f"""
SELECT feature, count(*) FILTER (is_base) AS base_users, count(*) FILTER (NOT is_base) AS current_users,
       avg(value) FILTER (is_base) AS base_mean, avg(value) FILTER (NOT is_base) AS current_mean,
       max(abs(base_share - current_share)) AS ks
FROM (
    SELECT *, sum(is_base::INT) OVER so_far / nullif(sum(is_base::INT) OVER whole, 0) AS base_share,
           sum(1 - is_base::INT) OVER so_far / nullif(sum(1 - is_base::INT) OVER whole, 0) AS current_share
    FROM ({_period_values_sql("2025-02-01", "2025-03-01", True)}
          UNION ALL {_period_values_sql("2025-03-01", "2025-03-29", False)})
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY round(value, 6))
) GROUP BY feature
"""

UNSEEN_CATEGORIES = """
SELECT * FROM (
    SELECT field, value, count(*) AS event_rows, count(DISTINCT user_id) AS users,
           min(drop_date) AS first_drop, count(*) / sum(count(*)) OVER (PARTITION BY field) AS row_share
    FROM (SELECT user_id, drop_date, unnest(['event_type', 'channel']) AS field,
                 unnest([event_type, channel]) AS value FROM event_log)
    WHERE value IS NOT NULL GROUP BY field, value
) WHERE if(field = 'channel', 'channel_', 'count_') || value NOT IN (SELECT feature FROM saved_scaler)
"""
