"""Farelane: batch and streaming analytics for ride-hailing data, on PySpark."""

__version__ = "0.1.0"
