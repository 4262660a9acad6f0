"""Spark analytics for the match logs of two-player card games."""

__version__ = "0.1.0"
