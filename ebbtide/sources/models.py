"""Churn model persistence: Spark ML pipelines, or externally exported scaler and tree tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.text import escape_name
from ebbtide.models.ensemble import MAX_NODES, TreeEnsembleModel
from ebbtide.models.standardizer import StandardizerModel
from ebbtide.models.trees import Node, Tree
from ebbtide.runtime import collect_at_most
from ebbtide.sources.files import Folder

SCALER_TABLE = "saved_scaler.parquet"
TREE_TABLE = "saved_trees.parquet"

_SCALER_SCHEMA = "input_no bigint, feature string, centre double, spread double"
_TREE_SCHEMA = "tree_id bigint, node_no bigint, is_leaf boolean, feature string, threshold double, leaf_value double"
_MAX_INPUTS = 10_000


def save_model(model: PipelineModel, path: str) -> None:
    """Save the classifier, scaler and ordered input columns together, overwriting any existing model."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model written by ``save_model``, or build one from a folder of scaler and tree tables."""
    folder = Folder(spark, path)
    if folder.exists(TREE_TABLE):
        return model_from_tables(
            read_scaler_table(spark, path), read_tree_table(spark, path)
        )
    if not folder.exists("metadata"):
        raise FileNotFoundError(f"No saved model at {path}; train the models first")
    return PipelineModel.load(path)


def write_calibration(mappings: DataFrame, path: str) -> None:
    """Save fitted probability mappings for calibrating later scores, overwriting any existing ones."""
    mappings.write.parquet(path, "overwrite")


def read_calibration(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_scaler_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCALER_SCHEMA).parquet(f"{path}/{SCALER_TABLE}")


def read_tree_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TREE_SCHEMA).parquet(f"{path}/{TREE_TABLE}")


def scaler_from_table(scaler: DataFrame) -> StandardizerModel:
    """Build a scaler from a table of ``input_no``, ``feature``, ``centre`` and ``spread``."""
    inputs = sorted(
        collect_at_most(scaler, _MAX_INPUTS, "model inputs"),
        key=lambda row: row.input_no,
    )
    return StandardizerModel(
        inputCols=[escape_name(row.feature) for row in inputs],
        centres=[row.centre for row in inputs],
        spreads=[row.spread for row in inputs],
    )


def model_from_tables(scaler: DataFrame, trees: DataFrame) -> PipelineModel:
    """Build a churn model from a scaler table and a table with one row per tree node, ordering trees by ``tree_id``."""
    standardizer = scaler_from_table(scaler)
    feature_indices = {
        name: index for index, name in enumerate(standardizer.getInputCols())
    }
    node_rows = trees.select(
        "tree_id", "node_no", "is_leaf", "feature", "threshold", "leaf_value"
    )
    nodes: dict[int, list[Node]] = defaultdict(list)
    for tree_id, node_no, is_leaf, feature, threshold, value in collect_at_most(
        node_rows, MAX_NODES, "tree nodes"
    ):
        feature_index = None if is_leaf else feature_indices.get(escape_name(feature))
        if feature_index is None and not is_leaf:
            raise ValueError(
                f"Tree {tree_id} splits on {feature}, which the scaler does not list"
            )
        nodes[tree_id].append(Node(node_no, feature_index, threshold, value))
    tree_ids = sorted(nodes)
    ensemble = TreeEnsembleModel.of(
        (Tree.from_nodes(nodes[tree_id]) for tree_id in tree_ids), treeIds=tree_ids
    )
    return PipelineModel([standardizer, ensemble])
