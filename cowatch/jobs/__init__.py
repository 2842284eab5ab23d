"""Batch jobs: each takes input and output paths and returns the stored result."""
