"""Batch jobs, organized into one package per domain.

Each package has DataFrame transformations, functions that load data into a `TableStore`, and a
`jobs` module whose entry points take `(spark, data_dir)`, read the input tables and run the job.
"""
