"""Closebook: Spark pipelines that clean end-of-day market data exports and live quotes into a single fact table."""

__version__ = "0.1.0"
