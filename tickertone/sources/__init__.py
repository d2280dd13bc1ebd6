"""Data sources and sinks: Parquet tables, CSV corpora, databases and the web."""
