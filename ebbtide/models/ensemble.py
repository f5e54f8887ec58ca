"""Scoring for additive tree ensembles, independent of the training algorithm.

Hundreds of trees are too large for one generated expression, so they are broadcast and applied to Arrow
batches. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.arithmetic import logistic
from ebbtide.models.stages import PersistableStage, make_param
from ebbtide.models.trees import Tree, to_feature_matrix
from ebbtide.runtime import ship_package

# Maximum number of tree nodes per broadcast: about 100 MB.
MAX_NODES = 4_000_000


class TreeEnsembleModel(PersistableStage, Model):
    """Predicts the log odds of churn as ``intercept`` plus the user's leaf value from each tree."""

    savedTrees = make_param("savedTrees", "the trees, as lists")
    intercept = make_param(
        "intercept", "the log odds before the first tree", TypeConverters.toFloat
    )
    treeIds = make_param(
        "treeIds", "the trees' ids, if not 1, 2, 3 and so on", TypeConverters.toListInt
    )
    defaults = {"intercept": 0.0, "treeIds": []}

    @classmethod
    def of(cls, trees: Iterable[Tree], **params) -> TreeEnsembleModel:
        return cls(savedTrees=[tree.to_lists() for tree in trees], **params)

    def trees(self) -> list[Tree]:
        return [Tree.from_lists(*serialized) for serialized in self["savedTrees"]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_ensembles(dataset, [self], F.lit(0))

    def loss_curve(self, dataset: DataFrame) -> DataFrame:
        """Compute log loss, predicted churners and accuracy against ``label`` after each successive tree.

        Each batch is scored in a single pass over the ensemble and yields one row of partial sums per tree.
        """
        ensembles = broadcast_ensembles(dataset.sparkSession, [self])
        tree_ids = self["treeIds"] or range(1, len(self["savedTrees"]) + 1)

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ((intercept, trees),) = ensembles.value
            for batch in batches:
                features = to_feature_matrix(batch["inputs"])
                churned = batch["label"].to_numpy() == 1
                log_odds = np.full(len(batch), intercept)
                partial_sums = []
                for tree_id, tree in zip(tree_ids, trees):
                    log_odds += tree.predict(features)
                    predicted_churn = 1 / (1 + np.exp(-log_odds.clip(-1, 1))) > 0.5
                    partial_sums.append(
                        {
                            "tree_id": tree_id,
                            "trees": len(partial_sums) + 1,
                            "users": len(batch),
                            "loss": np.logaddexp(
                                0, np.where(churned, -log_odds, log_odds)
                            ).sum(),
                            "flagged": predicted_churn.sum(),
                            "correct": (predicted_churn == churned).sum(),
                        }
                    )
                if partial_sums:
                    yield pa.RecordBatch.from_pylist(partial_sums)

        schema = "tree_id long, trees long, users long, loss double, flagged long, correct long"
        return (
            dataset.select("label", vector_to_array("features").alias("inputs"))
            .mapInArrow(compute_partial_sums, schema)
            .groupBy("tree_id", F.col("trees").cast("int").alias("trees"))
            .agg(
                (F.sum("loss") / F.sum("users")).alias("log_loss"),
                F.sum("flagged").alias("predicted_churners"),
                (F.sum("correct") / F.sum("users")).alias("accuracy"),
            )
        )


def apply_ensembles(
    dataset: DataFrame, models: Sequence[TreeEnsembleModel], model_index: Column
) -> DataFrame:
    """Add ``log_odds``, ``probability`` and ``prediction``, scoring each row with the model at ``model_index``."""
    ensembles = broadcast_ensembles(dataset.sparkSession, models)

    @F.arrow_udf("double")
    def predict_log_odds(model_indices: pa.Array, inputs: pa.Array) -> pa.Array:
        log_odds = np.empty(len(inputs))
        for index, (intercept, trees) in enumerate(ensembles.value):
            row_indices = np.flatnonzero(model_indices.to_numpy() == index)
            if len(row_indices):
                features = to_feature_matrix(inputs.take(row_indices))
                log_odds[row_indices] = sum(
                    (tree.predict(features) for tree in trees), intercept
                )
        return pa.array(log_odds)

    probability = logistic(F.col("log_odds"))
    scored = dataset.withColumn(
        "log_odds", predict_log_odds(model_index, vector_to_array("features"))
    )
    return scored.withColumns(
        {"probability": probability, "prediction": (probability > 0.5).cast("double")}
    )


def broadcast_ensembles(
    spark: SparkSession, models: Sequence[TreeEnsembleModel]
) -> Broadcast:
    """Broadcast each model's intercept and trees after checking the total node count against ``MAX_NODES``."""
    ensembles = [(model["intercept"], model.trees()) for model in models]
    if sum(len(tree.left) for _, trees in ensembles for tree in trees) > MAX_NODES:
        raise ValueError(f"The trees have more than {MAX_NODES} nodes")
    ship_package(spark)
    return spark.sparkContext.broadcast(ensembles)
