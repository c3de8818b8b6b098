"""Read and write web archives (WARC, ISO 28500) through a Python data source."""
