"""Lending jobs and reports. Each takes a SparkSession and the directory containing its input tables.

Jobs that write tables also take an `output_dir`. If it is omitted, they write to a new directory under
`spark.checkpoint.dir`.
"""
