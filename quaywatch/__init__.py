"""Operational analytics for a data platform, written as PySpark jobs."""

__version__ = "0.1.0"
