"""Batch jobs that compose operators and publish tables. Each job is safe to rerun."""
