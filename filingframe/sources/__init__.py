"""Readers and writers for filing indexes, landed documents and stored tables."""
