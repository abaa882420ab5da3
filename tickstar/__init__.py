"""Spark pipelines that load raw market quotes through a message topic into a star schema and build reports."""

__version__ = "0.1.0"
