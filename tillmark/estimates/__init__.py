"""Approximate metrics with error estimates, based on sketches, bootstrapping and random sampling."""
