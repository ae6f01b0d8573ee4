"""Pipelines and per-table jobs."""
