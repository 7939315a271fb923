"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables, as ``NAME.parquet`` snapshots or as a store. Reports are
read-only. Plans for jobs and streams are dry runs: they run the real job in a scratch store,
leave ``data_dir`` unchanged, and return the job's stored output.
"""
