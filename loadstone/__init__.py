"""Spark jobs for loading, querying and benchmarking search collections."""

__version__ = "0.1.0"
