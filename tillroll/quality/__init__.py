"""Source data quality checks and reconciliation of the warehouse layers against the source."""
