"""Tillstar: a retail lakehouse on open-source Apache Spark, from raw files to a star schema."""

__version__ = "0.1.0"
