"""DataFrame transformations for the four campaign reports and their shared base tables."""
