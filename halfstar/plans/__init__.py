"""Batch jobs. Each writes under a caller-supplied output directory and is safe to interrupt and rerun."""
