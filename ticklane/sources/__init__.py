"""Data sources and sinks: landed files, the message log and result tables."""
