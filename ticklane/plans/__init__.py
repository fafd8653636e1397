"""Batch jobs and analyses, one package per domain.

In each package, ``queries`` runs the domain's jobs on a data directory (see ``sources.dataset``), and
``sql`` defines equivalent DuckDB queries that the tests use as a reference.
"""
