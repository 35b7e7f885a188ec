"""Batch jobs that read input tables from a directory, compose operators and return a DataFrame.

Jobs that write results take an ``output_dir``, which defaults to a new directory under the cluster's
shared directory. The ``*_sql`` modules provide DuckDB SQL reference implementations that the tests
compare the jobs against.
"""
