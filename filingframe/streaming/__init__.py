"""Incremental ingest of documents as they land."""
