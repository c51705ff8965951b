"""Opportunity scoring and ranking, based on expected return relative to production effort."""
