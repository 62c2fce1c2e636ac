"""End-to-end jobs: each reads the raw tables from a data folder, runs the
operators and returns (and where the job says so, writes) its result table.

Every job has the signature ``job(spark, data_dir, ...)`` with parameters as
keyword arguments, so the same function serves a scheduler and an interactive
session.
"""
