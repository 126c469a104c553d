"""Readers and writers for Parquet tables, the message log, the outbox, CSV and databases."""
