"""DuckDB reference SQL for the scoring queries, run against views named after the tables."""

from ebbtide.plans.features_sql import (
    MODEL_INPUTS,
    REFRESHED_FEATURES,
    USER_FEATURES,
    user_features_sql,
)
from ebbtide.plans.ingestion_sql import DELIVERED_EVENTS


def _risk_tier_sql(probability: str) -> str:
    return f"""CASE WHEN {probability} <= 0.3 THEN 'low' WHEN {probability} <= 0.6 THEN 'medium'
                    WHEN {probability} <= 0.8 THEN 'high' WHEN {probability} > 0.8 THEN 'critical'
                    ELSE 'unknown' END"""


def leaf_values_sql(features_query: str) -> str:
    """Return SQL that traverses each saved tree to find the ``leaf_value`` for each user in ``features_query``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN f.{name}::DOUBLE" for name in MODEL_INPUTS
    )
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({features_query}), walk(user_id, tree_id, node_no) AS (
        SELECT user_id, unnest((SELECT list(DISTINCT tree_id) FROM saved_trees)), 1::BIGINT FROM inputs
        UNION ALL
        SELECT w.user_id, w.tree_id,
               2 * w.node_no + ((CASE t.feature {when_clauses} END - s.centre) / s.spread > t.threshold)::INT
        FROM walk w
        JOIN saved_trees t ON t.tree_id = w.tree_id AND t.node_no = w.node_no AND NOT t.is_leaf
        JOIN saved_scaler s ON s.feature = t.feature
        JOIN inputs f ON f.user_id = w.user_id
    )
    SELECT user_id, tree_id, leaf_value FROM walk JOIN saved_trees USING (tree_id, node_no) WHERE is_leaf
    """


def scores_sql(features_query: str) -> str:
    """Return SQL that adds score columns to ``features_query`` using the saved trees."""
    return f"""
    SELECT *, (churn_probability > 0.5)::INT AS churn_prediction,
           {_risk_tier_sql("churn_probability")} AS risk_tier
    FROM ({features_query})
    JOIN (SELECT user_id, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_id))) AS churn_probability
          FROM ({leaf_values_sql(features_query)}) GROUP BY user_id) USING (user_id)
    """


SCORED_FEATURES = scores_sql(USER_FEATURES)

USER_SCORES = f"""
SELECT user_id, subscription_tier, churned, churn_prediction, churn_probability, risk_tier
FROM ({SCORED_FEATURES})
"""

RESCORED_USERS = f"""
WITH earlier AS ({USER_SCORES}), rescored AS (
    FROM ({scores_sql(REFRESHED_FEATURES)}) SEMI JOIN ({DELIVERED_EVENTS}) USING (user_id)
)
SELECT user_id, DATE '2025-05-01' AS scored_as_of, r.churn_prediction, r.churn_probability, r.risk_tier,
       e.risk_tier AS previous_tier
FROM rescored r LEFT JOIN earlier e USING (user_id)
UNION ALL
SELECT user_id, DATE '2025-04-01', churn_prediction, churn_probability, risk_tier, risk_tier
FROM earlier ANTI JOIN rescored USING (user_id)
"""

LOGGED_RISK_TIERS = f"""
SELECT run_id, model, user_id, coalesce(probability, prediction) AS churn_probability,
       {_risk_tier_sql("probability")} AS risk_tier
FROM model_predictions
"""

TIER_DISTRIBUTION = f"""
SELECT run_id, model, risk_tier, count(user_id) AS users,
       count(user_id) / sum(count(user_id)) OVER (PARTITION BY run_id, model) AS user_share,
       row_number() OVER (PARTITION BY run_id, model ORDER BY count(user_id) DESC, place)::INT AS size_rank
FROM (SELECT *, unnest(['low', 'medium', 'high', 'critical', 'unknown']) AS risk_tier,
             unnest(range(5)) AS place
      FROM (SELECT DISTINCT run_id, model FROM model_predictions))
LEFT JOIN ({LOGGED_RISK_TIERS}) USING (run_id, model, risk_tier)
GROUP BY run_id, model, risk_tier, place
"""

TIER_CALIBRATION = f"""
SELECT *, churn_rate / nullif(sum(churners) OVER () / sum(users) OVER (), 0) AS lift,
       churners / nullif(sum(churners) OVER (), 0) AS churner_share
FROM (
    SELECT risk_tier, count(user_id) AS users, count(*) FILTER (churned = 1) AS churners,
           avg(churn_probability) AS mean_probability, avg(churned) AS churn_rate
    FROM (SELECT unnest(['low', 'medium', 'high', 'critical']) AS risk_tier)
    LEFT JOIN (FROM ({USER_SCORES})
               WHERE user_id IN (SELECT user_id FROM user_accounts WHERE churned IS NOT NULL)) USING (risk_tier)
    GROUP BY risk_tier
)
"""

_FEATURES_A_WEEK_EARLIER = user_features_sql(
    "FROM event_log WHERE drop_date < '2025-03-25'", "2025-03-25"
)

TIER_MIGRATION = f"""
SELECT from_tier, to_tier, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_tier) AS from_share, avg(change) AS mean_change
FROM (SELECT coalesce(earlier.risk_tier, 'new') AS from_tier, later.risk_tier AS to_tier,
             later.churn_probability - earlier.churn_probability AS change
      FROM ({USER_SCORES}) later LEFT JOIN ({scores_sql(_FEATURES_A_WEEK_EARLIER)}) earlier USING (user_id))
GROUP BY from_tier, to_tier
"""

TOP_RISK_USERS = f"""
SELECT subscription_tier,
       row_number() OVER (PARTITION BY subscription_tier
                          ORDER BY round(churn_probability, 9) DESC, user_id)::INT AS risk_rank,
       user_id, churn_probability, risk_tier, total_revenue, recency_days
FROM ({SCORED_FEATURES}) QUALIFY risk_rank <= 100
"""

RISK_BY_ACCOUNT_GROUP = f"""
SELECT s.subscription_tier, a.country, count(*) AS users,
       count(*) FILTER (churn_prediction = 1) AS predicted_churners,
       sum(churn_probability) AS expected_churners, sum(s.total_revenue) AS total_revenue,
       sum(s.total_revenue * churn_probability) AS revenue_at_risk
FROM ({SCORED_FEATURES}) s LEFT JOIN user_accounts a USING (user_id) GROUP BY 1, 2
"""

RUN_SUMMARY = f"""
SELECT (SELECT count(*) FROM event_log) AS event_rows, (SELECT count(*) FROM user_accounts) AS accounts,
       (SELECT avg(churned) FROM user_accounts) AS account_churn_rate, count(*) AS scored_users,
       avg(churned) AS positive_rate, avg(churn_prediction) AS predicted_churn_rate
FROM ({USER_SCORES})
"""
