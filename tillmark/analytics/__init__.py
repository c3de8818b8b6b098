"""Exact analytics for campaigns, stores, members and sales attribution."""
