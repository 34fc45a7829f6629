"""Pre-load data quality checks and source-to-target reconciliation."""
