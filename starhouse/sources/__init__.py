"""Data sources and sinks: Parquet extracts, CSV files, databases and warehouse tables."""
