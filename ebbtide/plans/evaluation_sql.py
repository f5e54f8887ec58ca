"""DuckDB reference SQL for the evaluation queries, run against views named after the tables."""

from ebbtide.plans.features_sql import USER_FEATURES, roc_auc_sql
from ebbtide.plans.scoring_sql import leaf_values_sql


def round_half_even_sql(value: str) -> str:
    """Return SQL that rounds half to even at 4 decimals. The inner round corrects floating-point error on ties."""
    return f"round_even(round(({value}) * 1e4, 8), 0) / 1e4"


def f1_sql(prediction: str) -> str:
    """Return a SQL aggregate for the F1 score of a 0/1 expression against ``churned``."""
    return f"coalesce(2 * sum(churned * {prediction}) / nullif(sum(churned + {prediction}), 0), 0)"


HOLDOUT_METRICS = f"""
SELECT run_id, model,
       count(*) FILTER (churned = 1 AND prediction = 1) AS tp,
       count(*) FILTER (churned = 0 AND prediction = 1) AS fp,
       count(*) FILTER (churned = 1 AND prediction = 0) AS fn,
       count(*) FILTER (churned = 0 AND prediction = 0) AS tn,
       {round_half_even_sql("(tp + tn) / count(*)")} AS accuracy,
       {round_half_even_sql("coalesce(tp / nullif(tp + fp, 0), 0)")} AS precision,
       {round_half_even_sql("coalesce(tp / nullif(tp + fn, 0), 0)")} AS recall,
       {round_half_even_sql(f1_sql("prediction"))} AS f1
FROM model_predictions WHERE fold = -1 GROUP BY run_id, model
"""

HOLDOUT_ROC_AUC = roc_auc_sql(
    "FROM model_predictions WHERE fold = -1", "run_id, model", "probability"
)

BEST_THRESHOLDS = """
WITH best AS (
    SELECT run_id, model, probability AS threshold, count(*) OVER at_or_above AS flagged,
           2 * sum(churned) OVER at_or_above
               / (flagged + sum(churned) OVER (PARTITION BY run_id, model)) AS cv_f1
    FROM model_predictions WHERE fold <> -1 AND probability IS NOT NULL
    WINDOW at_or_above AS (PARTITION BY run_id, model ORDER BY probability DESC)
)
SELECT *, (SELECT coalesce(2 * count(*) FILTER (churned = 1 AND probability >= threshold)
                           / nullif(count(*) FILTER (probability >= threshold) + sum(churned), 0), 0)
           FROM model_predictions p
           WHERE p.run_id = b.run_id AND p.model = b.model AND fold = -1 AND probability IS NOT NULL
          ) AS holdout_f1
FROM (FROM best
      QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY cv_f1 DESC, threshold DESC) = 1) b
"""

RANKED_MODELS = f"""
WITH per_fold AS (
    SELECT run_id, model, fold, min(model_order) AS model_order, {f1_sql("prediction")} AS fold_f1
    FROM model_predictions GROUP BY run_id, model, fold
), per_model AS (
    SELECT run_id, model, min(model_order) AS model_order,
           {round_half_even_sql("coalesce(max(fold_f1) FILTER (fold = -1), 0)")} AS f1,
           count(*) FILTER (fold <> -1)::INT AS folds,
           {round_half_even_sql("avg(fold_f1) FILTER (fold <> -1)")} AS cv_f1_mean,
           {round_half_even_sql("stddev_pop(fold_f1) FILTER (fold <> -1)")} AS cv_f1_std
    FROM per_fold GROUP BY run_id, model
)
SELECT * EXCLUDE (model_order),
       row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, model_order, model)::INT AS f1_rank,
       f1_rank = 1 AS is_best
FROM per_model
"""

_COMPARED_MODELS = """
SELECT comparison_id, place, model, metrics
FROM (SELECT comparison_id, unnest(json_keys(doc)) AS model, unnest(json_extract(doc, '$.*')) AS metrics,
             unnest(range(len(json_keys(doc)))) AS place
      FROM (SELECT comparison_id, CASE WHEN json_valid(body) THEN body END AS doc FROM comparison_files))
QUALIFY bool_and(
    json_type(metrics) = 'OBJECT'
    AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(metrics, '$.*'))
) OVER (PARTITION BY comparison_id)
"""

EVALUATION_REPORTS = f"""
SELECT comparison_id, first(model ORDER BY f1 DESC, place) AS best_model, max(f1) AS best_f1,
       list(model ORDER BY f1 DESC, place) AS by_f1, list(model ORDER BY accuracy DESC, place) AS by_accuracy,
       CASE WHEN count(roc_auc) > 0 THEN list(model ORDER BY roc_auc DESC, place) END AS by_auc
FROM (SELECT *, (metrics ->> 'f1')::DOUBLE AS f1, (metrics ->> 'accuracy')::DOUBLE AS accuracy,
             (metrics ->> 'roc_auc')::DOUBLE AS roc_auc
      FROM ({_COMPARED_MODELS}))
GROUP BY comparison_id
"""

LEADERBOARD = f"""
SELECT metric, model, count(*) AS comparisons, count(*) FILTER (rank = 1) AS wins, avg(rank) AS mean_rank,
       avg(value) AS mean_value
FROM (SELECT *, (metrics ->> metric)::DOUBLE AS value,
             row_number() OVER (PARTITION BY comparison_id, metric ORDER BY value DESC, place) AS rank
      FROM (SELECT *, unnest(['f1', 'accuracy', 'roc_auc']) AS metric FROM ({_COMPARED_MODELS})))
WHERE value IS NOT NULL GROUP BY metric, model
"""

LOSS_CURVE = f"""
SELECT tree_id, row_number() OVER (ORDER BY tree_id)::INT AS trees,
       avg(ln(1 + exp(if(label = 1, -log_odds, log_odds)))) AS log_loss,
       count(*) FILTER (flagged) AS predicted_churners, avg((flagged::INT = label)::INT) AS accuracy
FROM (SELECT tree_id, coalesce(churned, 0) AS label,
             sum(leaf_value) OVER (PARTITION BY user_id ORDER BY tree_id) AS log_odds,
             1 / (1 + exp(-log_odds)) > 0.5 AS flagged
      FROM ({leaf_values_sql(USER_FEATURES)}) LEFT JOIN user_accounts USING (user_id))
GROUP BY tree_id
"""
