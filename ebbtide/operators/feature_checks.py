"""Feature checks to run before training: summary statistics, drift and univariate AUC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL
from ebbtide.functions.text import unescape_name
from ebbtide.functions.times import timestamp_literal
from ebbtide.operators.features import (
    CATEGORIES,
    Categories,
    compute_behaviour_features,
    unpivot_features,
    get_model_inputs,
    summarize_events,
)
from ebbtide.operators.frames import with_running_totals, add_missing_rows
from ebbtide.operators.metrics import roc_auc
from ebbtide.operators.periods import Period

_ZERO_TOLERANCE = 1e-9
# Round values before ranking so that floating-point summation order cannot break ties.
_RANKING_PLACES = 6


def feature_summary(features: DataFrame) -> DataFrame:
    """Return the user count, zero count, min, max, mean and population standard deviation of each model input."""
    min_value = F.min("value")
    max_value = F.max("value")
    summary = (
        unpivot_features(features)
        .groupBy("feature")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.abs("value") <= _ZERO_TOLERANCE).alias("zero_users"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.when(min_value == max_value, 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("std_value"),
        )
    )
    return _fill_missing_features(summary, features).fillna(0, ["users", "zero_users"])


def feature_auc(features: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of each model input, using that input alone as the score."""
    values = unpivot_features(features, [LABEL]).withColumn(
        "value", F.round("value", _RANKING_PLACES)
    )
    auc_scores = roc_auc(values, ["feature"], "value").withColumnRenamed(
        "roc_auc", "auc"
    )
    return _fill_missing_features(auc_scores, features).fillna(
        0, ["positives", "negatives"]
    )


def feature_drift(
    events: DataFrame,
    base: Period,
    current: Period,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Compute each behaviour feature's mean in two periods and the exact Kolmogorov-Smirnov statistic between them.

    Both periods are summarized in one aggregation, each as of its own end. The periods may overlap.
    """
    periods = {"base": base, "current": current}
    matching_periods = F.array(
        *(F.when(period.has_event(), name) for name, period in periods.items())
    )
    tagged = (
        events.filter(base.has_event() | current.has_event())
        .withColumn("period", F.explode(matching_periods))
        .filter(F.isnotnull("period"))
    )
    as_of = F.when(F.col("period") == "base", timestamp_literal(base.end)).otherwise(
        timestamp_literal(current.end)
    )
    features = compute_behaviour_features(
        summarize_events(tagged, categories, ["period"]), as_of, categories, ["period"]
    )

    period_values = {
        name: F.when(F.col("period") == name, F.col("value")) for name in periods
    }
    histogram = (
        unpivot_features(features, ["period"])
        .groupBy("feature", F.round("value", _RANKING_PLACES).alias("rounded"))
        .agg(
            *(F.count(value).alias(name) for name, value in period_values.items()),
            *(
                F.sum(value).alias(f"{name}_sum")
                for name, value in period_values.items()
            ),
        )
    )

    def empirical_cdf(period: str) -> Column:
        return F.try_divide(f"{period}_so_far", f"{period}_total")

    drift = (
        with_running_totals(histogram, ["feature"], F.asc("rounded"), list(periods))
        .groupBy("feature")
        .agg(
            *(F.sum(name).alias(f"{name}_users") for name in periods),
            *(
                F.try_divide(F.sum(f"{name}_sum"), F.sum(name)).alias(f"{name}_mean")
                for name in periods
            ),
            F.max(F.abs(empirical_cdf("base") - empirical_cdf("current"))).alias("ks"),
        )
    )
    return _fill_missing_features(drift, features).fillna(
        0, ["base_users", "current_users"]
    )


def _fill_missing_features(report: DataFrame, features: DataFrame) -> DataFrame:
    return add_missing_rows(
        report, "feature", [unescape_name(name) for name in get_model_inputs(features)]
    )
