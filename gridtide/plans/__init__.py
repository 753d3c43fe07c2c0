"""Batch jobs, grouped by domain.

Each job takes a SparkSession and a data directory and returns its main result as a DataFrame.
Jobs that write tables or models also take an output directory. The ``.sql`` file named after a
job is an independent reference definition of its result; see `gridtide.definitions`.
"""
