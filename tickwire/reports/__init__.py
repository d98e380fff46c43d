"""Analyst-facing reports that combine data from multiple tables."""
