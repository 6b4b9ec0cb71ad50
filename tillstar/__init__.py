"""Retail point-of-sale and loyalty analytics, with related governance reports, on Apache Spark."""

__version__ = "0.1.0"
