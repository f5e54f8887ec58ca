"""Churn classifiers as ``pyspark.ml`` stages, with cross-validation and model comparison."""
