"""Batch jobs that write tables. Each documents its behaviour when interrupted and rerun."""
