"""Shared base class and helpers for the library's ``pyspark.ml`` stages.

A classifier reads the vector ``features`` and the double ``label``, and its model adds ``prediction`` and,
if supported, ``probability``. These are MLlib's default column names, so any MLlib classifier is compatible.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class SingleClassError(ValueError):
    """Raised when the training data does not contain both churners and non-churners."""


def require_both_classes(class_counts: Mapping[int, int]) -> None:
    non_churners = class_counts.get(0, 0)
    churners = class_counts.get(1, 0)
    if not (non_churners and churners):
        raise SingleClassError(
            f"Cannot train on one class: the training users are {churners} churners and {non_churners} stayers"
        )


def make_param(name: str, doc: str, type_converter: Callable | None = None) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores all of its state in params, so it works with Spark's built-in pipeline persistence."""

    defaults: Mapping[str, object] = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)
