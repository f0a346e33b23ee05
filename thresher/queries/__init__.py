"""Predefined jobs that run on a churn project's data folder.

Every public function in these modules takes a SparkSession and the folder path, and returns a DataFrame. They are thin
wrappers that pass the project's table and column names to the generic operators, workflows and streams. Jobs that write
files take an optional ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
