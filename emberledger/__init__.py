"""Harmonize wildfire incident status reports from several formats into analysis-ready Spark tables."""

__version__ = "0.1.0"
