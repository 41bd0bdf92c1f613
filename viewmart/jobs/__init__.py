"""Batch jobs that maintain stored tables. Each job is safe to rerun after an interruption."""
