"""Streaming jobs.

Each job consumes the files that have landed since its last run, updates its tables in the output
directory and returns the current result. Checkpoints are stored in the same directory.
"""
