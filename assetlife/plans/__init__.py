"""Predefined jobs that run on a directory of fleet tables.

Every public function in this package's modules takes a SparkSession and the input directory and
returns a DataFrame. Jobs that also write tables, models or reports accept an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
