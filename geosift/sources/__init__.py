"""Readers: Parquet tables, saved search fetch logs and live paged search."""
