"""The exchange's instrument catalog, and selection of the symbols to ingest."""
