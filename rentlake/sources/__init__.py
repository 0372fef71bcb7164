"""Scans and sinks: stored tables, the dated file lake, CSV and Parquet exports."""
