"""Hourly weather ingestion and marketing-channel scorecards on Apache Spark."""

__version__ = "0.1.0"
