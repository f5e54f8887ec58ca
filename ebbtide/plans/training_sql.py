"""DuckDB reference SQL for the training queries, over views named after the tables."""

from ebbtide.plans.evaluation_sql import f1_sql, round_half_even_sql
from ebbtide.plans.features_sql import (
    MODEL_INPUTS,
    USER_FEATURES,
    roc_auc_sql,
    unpivot_sql,
)

_HAS_LABEL = "user_id IN (SELECT user_id FROM user_accounts WHERE churned IS NOT NULL)"


def _assign_folds_sql(users_query: str, holdout_fraction: float) -> str:
    return f"""
    SELECT * EXCLUDE (place), if(place < 0, -1, place % 5)::INT AS fold, place < 0 AS is_test
    FROM (SELECT *, row_number() OVER (PARTITION BY churned ORDER BY md5('42:' || user_id)) - 1
                    - round({holdout_fraction} * count(*) OVER (PARTITION BY churned)) AS place
          FROM ({users_query}))
    """


def _standardize_sql(unpivoted_query: str) -> str:
    """Build SQL that adds a z-score ``z`` to unpivoted rows, using per-``fit`` statistics of the ``trains`` rows."""
    return f"""
    SELECT *, (value - avg(value) FILTER (trains) OVER input)
              / coalesce(nullif(stddev_pop(value) FILTER (trains) OVER input, 0), 1) AS z
    FROM ({unpivoted_query}) WINDOW input AS (PARTITION BY fit, feature)
    """


def _naive_bayes_sql(unpivoted_query: str) -> str:
    """Build the naive Bayes ``parameters`` and ``scores`` CTEs for each ``fit`` in the unpivoted rows."""
    return f"""
    scaled AS MATERIALIZED ({_standardize_sql(unpivoted_query)}), parameters AS (
        SELECT fit, churned, feature, count(*) AS users,
               count(*) / sum(count(*)) OVER (PARTITION BY fit, feature) AS prior,
               avg(z) AS class_mean, var_pop(z) + 1e-9 AS class_variance
        FROM scaled WHERE trains GROUP BY fit, churned, feature
    ), scores AS (
        SELECT s.fit, s.user_id, s.churned, s.trains,
               ln(any_value(one.prior / zero.prior)) + sum(
                   ln(zero.class_variance / one.class_variance)
                   + ((z - zero.class_mean) ** 2 / zero.class_variance
                      - (z - one.class_mean) ** 2 / one.class_variance)) / 2 AS log_odds
        FROM scaled s
        JOIN parameters zero ON zero.fit = s.fit AND zero.feature = s.feature AND zero.churned = 0
        JOIN parameters one ON one.fit = s.fit AND one.feature = s.feature AND one.churned = 1
        GROUP BY ALL
    )"""


_USERS_WITH_FOLDS = _assign_folds_sql(USER_FEATURES, 0.2)
_LABELLED_FIT = _naive_bayes_sql(
    unpivot_sql(USER_FEATURES, f"user_id, churned, 0 AS fit, {_HAS_LABEL} AS trains")
)

HOLDOUT_SPLIT = f"SELECT user_id, churned, is_test FROM ({_USERS_WITH_FOLDS})"

TRAINING_FOLDS = f"SELECT user_id, churned, fold FROM ({_USERS_WITH_FOLDS})"

SCALED_INPUTS = f"""
SELECT user_id, churned, NOT trains AS is_test,
       list(z ORDER BY list_position({MODEL_INPUTS}, feature)) AS scaled
FROM ({_standardize_sql(unpivot_sql(_USERS_WITH_FOLDS, "user_id, churned, 0 AS fit, NOT is_test AS trains"))})
GROUP BY user_id, churned, trains
"""

NAIVE_BAYES_PARAMETERS = f"WITH {_LABELLED_FIT} SELECT * EXCLUDE (fit) FROM parameters"

NAIVE_BAYES_SCORES = f"""
WITH {_LABELLED_FIT}
SELECT user_id, log_odds, (log_odds > 0)::INT AS churn_prediction,
       round(1 / (1 + exp(least(-log_odds, 700))), 6) AS churn_probability
FROM scores
"""

_USERS_PER_FOLD_FIT = f"""
SELECT *, unnest(range(5)) AS fit FROM ({_assign_folds_sql(f"FROM ({USER_FEATURES}) WHERE {_HAS_LABEL}", 0)})
"""

OUT_OF_FOLD_PREDICTIONS = f"""
WITH {_naive_bayes_sql(unpivot_sql(_USERS_PER_FOLD_FIT, "user_id, churned, fit, fold <> fit AS trains"))},
predictions AS (
    SELECT user_id, churned, fit::INT AS fold, (log_odds > 0)::INT AS churn_prediction
    FROM scores WHERE NOT trains
), folds AS (
    SELECT *, avg(fold_f1) OVER () AS cv_f1_mean, stddev_pop(fold_f1) OVER () AS cv_f1_std
    FROM (SELECT fold, {f1_sql("churn_prediction")} AS fold_f1 FROM predictions GROUP BY fold)
)
FROM predictions JOIN folds USING (fold)
"""

RULE_COMPARISON = f"""
WITH dealt AS MATERIALIZED (
    SELECT *, avg(churned) FILTER (NOT is_test) OVER () AS base_rate,
           avg(recency_days) FILTER (NOT is_test) OVER () AS mean_recency,
           coalesce(avg(churned) FILTER (NOT is_test) OVER (PARTITION BY subscription_tier_encoded),
                    base_rate) AS tier_rate
    FROM ({_USERS_WITH_FOLDS})
), predictions AS (
    SELECT unnest(['majority', 'recency_rule', 'tier_rate']) AS model, user_id, churned, is_test,
           unnest([base_rate > 0.5, recency_days > mean_recency, tier_rate > base_rate])::INT
               AS churn_prediction,
           unnest([NULL, NULL, tier_rate]) AS churn_probability, unnest([1, 2, 3]) AS place
    FROM dealt
), metrics AS (
    SELECT model, f1, {round_half_even_sql("roc_auc")} AS roc_auc,
           row_number() OVER (ORDER BY f1 DESC, place) = 1 AS is_best
    FROM (SELECT model, place, {round_half_even_sql(f1_sql("churn_prediction"))} AS f1
          FROM predictions WHERE is_test GROUP BY model, place)
    JOIN ({roc_auc_sql("FROM predictions WHERE is_test", "model", "churn_probability")}) USING (model)
)
SELECT * EXCLUDE (place) FROM predictions JOIN metrics USING (model)
"""
