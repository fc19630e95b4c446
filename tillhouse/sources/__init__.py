"""Data sources and sinks: inbox directories, CSV files, databases and stored tables."""
