"""I/O for Parquet tables, CSV extracts and exports, and the store that publishes results."""
