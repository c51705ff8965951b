"""Data sources and sinks: table folders, raw feeds, CSV, databases and SQL."""
