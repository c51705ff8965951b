"""Ingest raw JSON responses into typed tables."""
