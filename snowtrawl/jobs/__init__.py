"""Batch jobs. Each commits its output as a named run, so it is safe to restart after an interruption."""
