"""Shared test utilities: row builders, comparison helpers and reference parser implementations."""
