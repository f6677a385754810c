"""Batch jobs and reports, with one package per business area.

Each module defines its logic as DataFrame transformations, alongside the jobs that run them on
stored tables. A job takes a SparkSession and a data directory and returns its result. Jobs that
write output also take an ``output_dir``.
"""
