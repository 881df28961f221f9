"""Shelfcast: Spark jobs that validate, model and predict item sales in retail outlets."""

__version__ = "0.1.0"
