"""Market analytics on the trade history: bars, indicators, alerts, and symbol correlation and clustering."""
