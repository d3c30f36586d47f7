"""Warehouse loads, purchase analytics and streaming jobs for a live-shopping store, built on Spark."""

__version__ = "0.1.0"
