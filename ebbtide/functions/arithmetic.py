"""Arithmetic expressions that never raise, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def logistic(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))


def round_metric(metric: Column | str) -> Column:
    """Round a metric to four decimal places for reporting, using half-even rounding."""
    return F.bround(metric, 4)
