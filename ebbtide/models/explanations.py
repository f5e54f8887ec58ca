"""SHAP explanations for tree models: exact per-user contributions to the log odds, and global feature importance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.defaults import USER
from ebbtide.functions.sql import array_of, literal
from ebbtide.functions.text import unescape_name
from ebbtide.functions.tiers import RISK_TIERS, RiskTiers
from ebbtide.models.ensemble import TreeEnsembleModel, broadcast_ensembles
from ebbtide.models.shapley import compute_shap_values
from ebbtide.models.trees import to_feature_matrix
from ebbtide.operators.features import build_input_array
from ebbtide.operators.frames import add_missing_rows

AT_RISK_TIERS = ("high", "critical")
# Values are compared at this precision so that floating-point error does not affect ranking.
_DECIMAL_PLACES = 9


def explain_scores(
    users: DataFrame,
    model: PipelineModel,
    tiers_to_explain: Sequence[str] = AT_RISK_TIERS,
    tiers: RiskTiers = RISK_TIERS,
) -> DataFrame:
    """Return each feature's value, ``contribution`` and ``reason_rank`` for every user in ``tiers_to_explain``.

    All ``users`` form the background dataset, and ``base_value`` is their mean log odds. A user's contributions
    plus ``base_value`` sum to their ``log_odds``. ``users`` is read twice; pass a stored table. User rows are not
    shuffled.
    """
    explainer = _Explainer(users, model)
    scored = model.transform(users).withColumn(
        "risk_tier", tiers.of(F.col("probability"))
    )
    sortable_reasons = F.transform(
        explainer.reasons(),
        lambda reason: F.struct(
            (-F.round(reason["contribution"], _DECIMAL_PLACES)).alias("negated"),
            reason.alias("reason"),
        ),
    )
    ranked_reasons = F.sort_array(sortable_reasons)["reason"]
    return (
        scored.filter(F.col("risk_tier").isin(*tiers_to_explain))
        .select(
            USER,
            "risk_tier",
            "log_odds",
            F.posexplode_outer(ranked_reasons).alias("place", "reason"),
        )
        .select(
            *(
                USER,
                "reason.feature",
                "risk_tier",
                "log_odds",
                F.lit(explainer.base_value).alias("base_value"),
            ),
            *(
                "reason.feature_value",
                "reason.contribution",
                (F.col("place") + 1).alias("reason_rank"),
            ),
        )
    )


def feature_importance(users: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each feature's mean absolute SHAP value over all ``users``, with its share of the total and rank.

    ``direction`` is the correlation between the feature and its contribution; null if either is constant.
    """
    explainer = _Explainer(users, model)
    value = F.col("feature_value")
    contribution = F.col("contribution")

    def has_variance(column: Column) -> Column:
        return F.round(F.min(column), _DECIMAL_PLACES) < F.round(
            F.max(column), _DECIMAL_PLACES
        )

    correlation = F.try_divide(
        F.covar_pop(value, contribution),
        F.stddev_pop(value) * F.stddev_pop(contribution),
    )
    feature_stats = (
        model.stages[0]
        .transform(users)
        .select(F.inline_outer(explainer.reasons()))
        .groupBy("feature")
        .agg(
            F.avg(F.abs(contribution)).alias("importance"),
            F.when(has_variance(value) & has_variance(contribution), correlation).alias(
                "direction"
            ),
        )
    )
    rank_window = Window.orderBy(
        F.round("importance", _DECIMAL_PLACES).desc(), "feature"
    )
    total = F.sum("importance").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    all_features = add_missing_rows(feature_stats, "feature", explainer.names).fillna(
        {"importance": 0.0}
    )
    return all_features.select(
        "feature",
        "importance",
        F.when(F.round(total, _DECIMAL_PLACES) > 0, F.col("importance") / total).alias(
            "importance_share"
        ),
        "direction",
        F.row_number().over(rank_window).alias("importance_rank"),
    )


class _Explainer:
    """Computes SHAP values from a model's trees and the per-leaf user counts of a background dataset."""

    def __init__(self, users: DataFrame, model: PipelineModel):
        scaler, ensemble = model.stages
        if not isinstance(ensemble, TreeEnsembleModel):
            raise ValueError(
                f"Only tree ensembles can be explained, not a {type(ensemble).__name__}"
            )
        self._inputs = scaler.getInputCols()
        self.names = [unescape_name(name) for name in self._inputs]
        self._ensembles = broadcast_ensembles(users.sparkSession, [ensemble])
        trees = ensemble.trees()
        leaf_sizes = [np.zeros(len(tree.left), np.int64) for tree in trees]
        for tree_index, node, size in self._count_leaves(
            scaler.transform(users)
        ).collect():
            leaf_sizes[tree_index][node] = size
        self._leaf_sizes = users.sparkSession.sparkContext.broadcast(leaf_sizes)
        tree_means = (
            tree.value @ sizes / max(sizes.sum(), 1)
            for tree, sizes in zip(trees, leaf_sizes)
        )
        self.base_value = float(sum(tree_means, ensemble["intercept"]))

    def _count_leaves(self, scaled: DataFrame) -> DataFrame:
        """Count users per leaf. Returns at most one row per node, so the broadcast size check bounds the result."""
        ensembles = self._ensembles

        def count_per_batch(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ((_, trees),) = ensembles.value
            for batch in batches:
                features = to_feature_matrix(batch["inputs"])
                leaf_counts = [np.empty((3, 0), np.int64)]
                for tree_index, tree in enumerate(trees):
                    nodes, sizes = np.unique(tree.route(features), return_counts=True)
                    leaf_counts.append(
                        np.stack([np.full(len(nodes), tree_index), nodes, sizes])
                    )
                yield pa.record_batch(
                    list(np.hstack(leaf_counts)), names=["tree", "node", "users"]
                )

        inputs = scaled.select(vector_to_array("features").alias("inputs"))
        return (
            inputs.mapInArrow(count_per_batch, "tree long, node long, users long")
            .groupBy("tree", "node")
            .sum("users")
        )

    def reasons(self) -> Column:
        """Build an array column of each ``feature`` with its unscaled value and contribution. Requires scaled rows."""
        ensembles = self._ensembles
        leaf_sizes = self._leaf_sizes

        @F.arrow_udf("array<double>")
        def compute_contributions(inputs: pa.Array) -> pa.Array:
            ((_, trees),) = ensembles.value
            shap_values = compute_shap_values(
                trees, leaf_sizes.value, to_feature_matrix(inputs)
            )
            return pa.ListArray.from_arrays(
                np.arange(len(inputs) + 1) * len(shap_values), shap_values.T.ravel()
            )

        names = array_of(map(literal, self.names))
        values = build_input_array(self._inputs)
        zipped = F.arrays_zip(
            names, values, compute_contributions(vector_to_array("features"))
        )
        return zipped.cast(
            "array<struct<feature string, feature_value double, contribution double>>"
        )
