"""Spark pipelines that build point-in-time features, default labels and credit reports from raw lending feeds."""

__version__ = "0.1.0"
