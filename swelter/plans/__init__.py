"""Batch jobs.

Each job consists of a DataFrame transformation and a ``(spark, source)`` entry point that reads
its input tables from the warehouse. Jobs that write take an ``output`` directory, which defaults to a
new directory in the shared scratch space. Each package's ``sql`` module defines the expected results
as DuckDB reference queries, and the tests validate the jobs against them.
"""
