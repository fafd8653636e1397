"""Batch jobs that decode, validate, profile and aggregate trade log messages."""
