"""Forecast and explain student credit completion with Apache Spark."""

__version__ = "0.1.0"
