"""Composite jobs: the full refresh and dashboard publishing."""
