"""Order-line analyses built from the operators.

Each module has up to three kinds of function: transformations on order-line DataFrames, `run_*` jobs
that read stored input and write results, and queries that take `(spark, data_dir)`.
"""
