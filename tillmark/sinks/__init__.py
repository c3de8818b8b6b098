"""Sinks for writing output tables."""
