"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the input tables
(``<base>/<table>.parquet``), runs one piece of the catalogue, feed, graph or scoring
work, writes the tables the job is responsible for, and returns its result DataFrame.
Jobs that write take ``out``: a folder that must not exist yet; by default a fresh
folder under the session's shared checkpoint root (``spark.checkpoint.dir``).
"""
