"""Repeat-purchase and churn analytics for online marketplaces, written for Apache Spark."""

__version__ = "0.1.0"
