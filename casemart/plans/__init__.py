"""Batch jobs.

Each job takes a SparkSession and its input location, and returns a DataFrame. Jobs that write also
take an output location, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
