"""Spark ETL for retail feeds: clean and stage incoming files, and refresh weekly sales aggregates."""

__version__ = "0.2.0"
