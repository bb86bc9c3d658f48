"""Readers and writers for Parquet inputs, state tables, databases, HTML, PDF and JSON exports."""
