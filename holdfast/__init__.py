"""Churn risk and lifetime value for subscription businesses, on Apache Spark."""

__version__ = "0.1.0"
