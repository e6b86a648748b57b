"""Structured Streaming consumers of play messages.

A ``start_*`` function starts a consumer on a topic and returns its handle. A function that takes
``(spark, data_dir)`` is a named query: it runs the consumer over the recorded messages in the
input folder and returns the final table. Each module's companion ``*_sql`` module defines the
expected results in DuckDB SQL, and the tests compare the two.
"""
