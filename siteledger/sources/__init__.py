"""Readers and writers: Parquet tables, staging CSV, landed API payloads, image listings and the
merge sinks that keep target tables in step with their sources."""
