"""DuckDB reference SQL for the model maintenance queries, over views named after the tables."""

from ebbtide.plans.features_sql import MODEL_INPUTS, WEEKLY_SNAPSHOTS
from ebbtide.plans.scoring_sql import scores_sql

_LABELLED_FEATURES = f"""
WITH changes AS (
    FROM account_history WHERE user_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY user_id, changed_at)
), remaining AS (
    SELECT s.*, c.subscription_tier
    FROM ({WEEKLY_SNAPSHOTS}) s ASOF JOIN changes c ON c.user_id = s.user_id AND c.changed_at < s.cutoff::TIMESTAMP
    WHERE c.churned IS DISTINCT FROM 1
), departures AS (
    SELECT cutoff, user_id, min(changed_at) AS churned_at
    FROM remaining JOIN changes USING (user_id)
    WHERE churned = 1 AND changed_at >= cutoff AND changed_at < cutoff + 28
    GROUP BY ALL
)
SELECT *, (churned_at IS NOT NULL)::INT AS label,
       CASE subscription_tier WHEN 'basic' THEN 1 WHEN 'premium' THEN 2 ELSE 0 END AS subscription_tier_encoded
FROM remaining LEFT JOIN departures USING (cutoff, user_id)
"""

LABELLED_SNAPSHOTS = f"""
SELECT cutoff, user_id, subscription_tier, churned_at, label, [{", ".join(MODEL_INPUTS)}]::DOUBLE[] AS features
FROM ({_LABELLED_FEATURES})
"""

# Scoring is keyed on user_id, so prefix it with the cutoff to keep it unique across snapshots.
_SCORED_SNAPSHOTS = scores_sql(
    f"SELECT * REPLACE (cutoff::TEXT || user_id AS user_id) FROM ({_LABELLED_FEATURES})"
)

BACKTEST = f"""
WITH scored AS MATERIALIZED (
    SELECT cutoff, risk_tier, label, churn_probability, round(churn_probability, 9) AS score FROM ({_SCORED_SNAPSHOTS})
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY cutoff ORDER BY score)
              + (count(*) OVER (PARTITION BY cutoff, score) - 1) / 2 AS mid_rank
    FROM scored
), overall AS (
    SELECT cutoff, avg(label) AS base_rate,
           (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS roc_auc
    FROM ranked GROUP BY cutoff
), cells AS (
    SELECT DATE '2025-02-10' + 7 * week::INT AS cutoff, unnest(['low', 'medium', 'high', 'critical']) AS risk_tier
    FROM range(8) AS weeks(week)
)
SELECT cutoff, risk_tier, count(label) AS users, count(*) FILTER (label = 1) AS churners,
       avg(churn_probability) AS mean_probability, avg(label) AS churn_rate,
       churn_rate / nullif(base_rate, 0) AS lift, roc_auc
FROM cells LEFT JOIN scored USING (cutoff, risk_tier) LEFT JOIN overall USING (cutoff)
GROUP BY cutoff, risk_tier, base_rate, roc_auc
"""
