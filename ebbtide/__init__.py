"""Clickstream features, behavioural segments and churn risk on Apache Spark."""

__version__ = "0.1.0"
