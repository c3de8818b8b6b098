"""Source data-quality checks and report reconciliation."""
