"""Readers and writers: Parquet tables, raw telemetry lines, JSON messages and records."""
