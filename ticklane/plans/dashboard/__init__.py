"""The market dashboard: seven panels, drill-downs, and low-cost approximations of the same metrics."""
