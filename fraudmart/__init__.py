"""Spark-native card-fraud warehouse: validation, relational store, star schema,
reports and fraud models, built on DataFrame, SQL, Structured Streaming and MLlib."""

__version__ = "0.1.0"
