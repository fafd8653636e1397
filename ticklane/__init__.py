"""Collect, score and analyse an exchange's public trades with Spark."""

__version__ = "0.2.0"
