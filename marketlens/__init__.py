"""Marketplace analytics on PySpark: validated CSV ingestion, order facts, dashboards, streaming and models."""

__version__ = "0.1.0"
