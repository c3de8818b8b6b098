"""Jobs that keep published tables current: the nightly refresh, incremental loads and restatements."""
