"""Heuristic baselines for benchmarking trained models. They also serve as examples of custom estimators."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.models.stages import PersistableStage, make_param
from ebbtide.runtime import collect_at_most

_MAX_GROUPS = 1000


class MajorityClass(PersistableStage, Estimator):
    """Predicts the most frequent training label for every user, or 0 on a tie. Does not output a probability."""

    def _fit(self, dataset: DataFrame) -> MajorityClassModel:
        n_churners, n_users = dataset.agg(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()
        return MajorityClassModel(majority=int(2 * n_churners > n_users))


class MajorityClassModel(PersistableStage, Model):
    majority = make_param(
        "majority", "the commoner training label", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", F.lit(self["majority"]))


class AboveMeanRule(PersistableStage, Estimator, HasInputCol):
    """Predicts churn where ``inputCol`` exceeds its training mean. Does not output a probability."""

    def _fit(self, dataset: DataFrame) -> AboveMeanRuleModel:
        (mean,) = dataset.agg(F.avg(self.getInputCol())).first()
        return AboveMeanRuleModel(inputCol=self.getInputCol(), mean=mean)


class AboveMeanRuleModel(PersistableStage, Model, HasInputCol):
    mean = make_param("mean", "the training mean of the input", TypeConverters.toFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction", (F.col(self.getInputCol()) > self["mean"]).cast("double")
        )


class GroupRate(PersistableStage, Estimator, HasInputCol):
    """Scores users by their ``inputCol`` group's training churn rate and predicts churn above the overall rate."""

    def _fit(self, dataset: DataFrame) -> GroupRateModel:
        counts = dataset.groupBy(F.col(self.getInputCol()).alias("group")).agg(
            F.count_if(F.col("label") == 1).alias("churners"),
            F.count("*").alias("users"),
        )
        groups = collect_at_most(counts, _MAX_GROUPS, f"values of {self.getInputCol()}")
        return GroupRateModel(
            inputCol=self.getInputCol(),
            rates=[[row.group, row.churners / row.users] for row in groups],
            overallRate=sum(row.churners for row in groups)
            / sum(row.users for row in groups),
        )


class GroupRateModel(PersistableStage, Model, HasInputCol):
    rates = make_param(
        "rates", "pairs of a group and its training churn rate", TypeConverters.toList
    )
    overallRate = make_param(
        "overallRate", "the rate given to unseen groups", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        group = F.col(self.getInputCol())
        overall_rate = F.lit(self["overallRate"])
        rate = F.coalesce(
            *(F.when(group.eqNullSafe(value), rate) for value, rate in self["rates"]),
            overall_rate,
        )
        return dataset.withColumns(
            {"probability": rate, "prediction": (rate > overall_rate).cast("double")}
        )
