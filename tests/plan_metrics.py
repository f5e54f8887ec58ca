"""Helpers for inspecting operators and row-count metrics in executed query plans."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def executed_plan_nodes(df: DataFrame) -> Iterator:
    """Execute ``df`` and yield the nodes of its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        is_stage = node.nodeName().endswith("QueryStage")
        stack += (
            [node.plan()] if is_stage else map(children.apply, range(children.size()))
        )


def output_row_counts(df: DataFrame, operator_suffix: str) -> list[int]:
    """Return the output row count of each operator whose name ends with ``operator_suffix``."""
    matching_nodes = (
        node
        for node in executed_plan_nodes(df)
        if node.nodeName().endswith(operator_suffix)
    )
    metric = "pythonNumRowsReceived" if "Arrow" in operator_suffix else "numOutputRows"
    return [node.metrics().apply(metric).value() for node in matching_nodes]


def count_shuffled_rows(df: DataFrame, min_columns: int = 0) -> int:
    """Count the rows written by all shuffles with at least ``min_columns`` columns."""
    shuffles = (
        node for node in executed_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    wide_shuffles = (node for node in shuffles if node.output().size() >= min_columns)
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in wide_shuffles
    )


def blocking_operator_names(df: DataFrame) -> list[str]:
    """Return the names of operators that consume their entire input partition before emitting a row."""
    names = (node.nodeName() for node in executed_plan_nodes(df))
    return [name for name in names if name == "Sort" or name.endswith("HashAggregate")]
