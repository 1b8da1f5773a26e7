"""Medallion pipeline for card payments on Spark: landing files, bronze, silver and gold."""

__version__ = "0.1.0"
