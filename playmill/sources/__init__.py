"""Readers and writers for input tables, CSV files, collections, topics, result tables and models."""
