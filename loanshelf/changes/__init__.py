"""Batch updates to the database.

Each operator takes the tables and a batch of requests, evaluates every request, and returns the resulting table
changes. Operators never modify persisted tables: ``workflow`` writes and publishes their results.
"""
