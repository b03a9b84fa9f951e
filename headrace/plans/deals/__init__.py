"""Sales deal pipelines: load CSV exports into a raw table and merge them into the opportunity table."""
