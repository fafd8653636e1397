"""Build and maintain the trade history tables."""
