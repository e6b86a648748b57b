"""Batch and streaming play count analytics and song recommendations on Spark."""

__version__ = "0.1.0"
