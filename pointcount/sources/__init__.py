"""I/O for Parquet tables, CSV exports, and delivered workbooks and sheet files."""
