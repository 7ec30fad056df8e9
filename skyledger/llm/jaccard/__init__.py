"""Exact Jaccard self-join on word shingles. See ``join`` for the entry point and an overview of the algorithm."""
