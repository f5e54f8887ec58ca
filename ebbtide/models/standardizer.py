"""The first stage of every churn model, which assembles the input columns into a standardized feature vector."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame

from ebbtide.functions.sql import array_of
from ebbtide.models.stages import PersistableStage, make_param
from ebbtide.operators.scaling import ScalerStats, fit_scaler_stats


class Standardizer(PersistableStage, Estimator, HasInputCols):
    """Centres the inputs and scales by the population standard deviation; MLlib uses the sample standard deviation."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        return StandardizerModel.of(fit_scaler_stats(dataset, self.getInputCols()))


class StandardizerModel(PersistableStage, Model, HasInputCols):
    """Adds ``features``. Inputs are resolved by name, so added or reordered columns do not affect the vector."""

    centres = make_param(
        "centres", "what is subtracted from each input", TypeConverters.toListFloat
    )
    spreads = make_param(
        "spreads", "what each centred input is divided by", TypeConverters.toListFloat
    )

    @classmethod
    def of(cls, stats: ScalerStats) -> StandardizerModel:
        return cls(inputCols=stats.inputs, centres=stats.centres, spreads=stats.spreads)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        available_cols = set(dataset.columns)
        missing_cols = [
            name for name in self.getInputCols() if name not in available_cols
        ]
        if missing_cols:
            raise ValueError(
                f"The table lacks these model inputs: {', '.join(missing_cols)}"
            )
        stats = ScalerStats(self.getInputCols(), self["centres"], self["spreads"])
        return dataset.withColumn(
            "features", array_to_vector(array_of(stats.expressions()))
        )
