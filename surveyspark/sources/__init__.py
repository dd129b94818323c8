"""Readers and writers: fixed-width lines, survey CSV exports and Parquet tables."""
