"""Spark jobs that turn a registry of electric-vehicle charging sites into tables, reports and models."""

__version__ = "0.1.0"
