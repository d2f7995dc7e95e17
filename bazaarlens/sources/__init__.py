"""Declared schemas, table access, ingest with quarantine, loads and upserts."""
