"""Spark-native analytics for hourly weather and air-quality station networks.

The library flags and repairs bad hourly readings with configurable quality rules,
rolls them up to dense local days, weeks and months, fills gaps, audits what the
cleaning changed, builds chart-ready tables and estimates holiday effects on
pollution with a weather regression. Everything is a DataFrame transformation.
"""

from monsoon.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
