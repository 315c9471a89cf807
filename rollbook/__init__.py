"""Weighted education indicators from household-survey microdata, on Apache Spark."""

__version__ = "0.1.0"
