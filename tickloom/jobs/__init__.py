"""Batch jobs that write persistent output. Each is safe to rerun after an interruption."""
