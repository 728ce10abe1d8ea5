"""Predefined jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write files also accept an ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log its path.
"""
