"""Batch jobs.

Every job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that
write data also take an output directory, which defaults to a new one in the shared scratch space.
"""
