"""Catalogue building and competitor price comparison over stored web pages, on Apache Spark."""

__version__ = "0.1.0"
