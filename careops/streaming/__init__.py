"""Structured Streaming twins of the batch jobs: the same results, computed as input arrives."""
