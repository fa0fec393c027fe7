"""Marts, dashboard reads, quality checks and batch jobs."""
