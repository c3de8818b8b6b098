"""Structured Streaming jobs that keep tables current as events, order lines and tag changes arrive."""
